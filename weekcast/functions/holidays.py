"""Hong Kong general holidays of any year, from the rules that fix them.

Easter and the days of the common calendar are simple. The others follow the
Chinese calendar, whose months begin on the day of the new moon in China and are
numbered by the sun's place in the sky, so both are computed here.
"""

from __future__ import annotations

import datetime as dt
from functools import cache
from math import floor, radians, sin

from dateutil.easter import easter

#: Julian day of the start, in China, of the day with ordinal 0.
_DAY_0 = 1721424.5 - 8 / 24
#: Astronomical tables count time without leap seconds, by now about 70 seconds ahead of the clock.
_CLOCK = 70 / 86400

#: Days by which a new moon differs from the mean one: amplitude, then multiples of the anomalies of
#: sun and moon, of the moon's distance from its node, and of the node itself.
_MOON_TERMS = ((-0.40720, 0, 1, 0, 0), (0.17241, 1, 0, 0, 0), (0.01608, 0, 2, 0, 0), (0.01039, 0, 0, 2, 0), (0.00739, -1, 1, 0, 0),
               (-0.00514, 1, 1, 0, 0), (0.00208, 2, 0, 0, 0), (-0.00111, 0, 1, -2, 0), (-0.00057, 0, 1, 2, 0), (0.00056, 1, 2, 0, 0),
               (-0.00042, 0, 3, 0, 0), (0.00042, 1, 0, 2, 0), (0.00038, 1, 0, -2, 0), (-0.00024, -1, 2, 0, 0), (-0.00017, 0, 0, 0, 1))


def new_moon(k: int) -> int:
    """Ordinal of the day, in China, of the k-th new moon since January 2000."""
    t = k / 1236.85
    sun, moon = 2.5534 + 29.10535670 * k, 201.5643 + 385.81693528 * k + 0.0107582 * t * t
    node_distance, node = 160.7108 + 390.67050284 * k - 0.0016118 * t * t, 124.7746 - 1.56375588 * k
    day = 2451550.09766 + 29.530588861 * k + 0.00015437 * t * t
    for size, a, b, c, d in _MOON_TERMS:
        day += size * (1 - 0.002516 * t) ** abs(a) * sin(radians(a * sun + b * moon + c * node_distance + d * node))
    return floor(day - _CLOCK - _DAY_0)


def sun_longitude(ordinal: int) -> float:
    """Degrees of the sun's way around the sky at the start of a day in China; 0 in spring."""
    t = (ordinal + _DAY_0 + _CLOCK - 2451545) / 36525
    anomaly = radians(357.52911 + 35999.05029 * t)
    centre = (1.914602 - 0.004817 * t) * sin(anomaly) + 0.019993 * sin(2 * anomaly) + 0.000289 * sin(3 * anomaly)
    return (280.46646 + 36000.76983 * t + 0.0003032 * t * t + centre - 0.00569 - 0.00478 * sin(radians(125.04 - 1934.136 * t))) % 360


def _reaches(degrees: float, first: dt.date) -> int:
    """Ordinal of the day, from ``first`` on, on which the sun comes to a longitude."""
    day = first.toordinal()
    while (sun_longitude(day + 1) - degrees + 180) % 360 < 180:
        day += 1
    return day


@cache
def lunar_months(year: int) -> dict[int, dt.date]:
    """First days of the months 1 to 10 of the Chinese year that begins in ``year``, leap months left out."""
    winter, next_winter = (_reaches(270, dt.date(y, 12, 18)) for y in (year - 1, year))
    k = floor((year - 2000) * 12.3685) - 3
    moons = [new_moon(i) for i in range(k, k + 18)]
    # The winter solstice is in month 11; with 13 months up to the next, the first in which the sun enters no new sign is a leap month.
    first, last = (max(i for i, day in enumerate(moons) if day <= solstice) for solstice in (winter, next_winter))
    signs = [floor(sun_longitude(day) / 30) for day in moons]
    leap = next((i for i in range(first + 1, last) if signs[i] == signs[i + 1]), None) if last - first == 13 else None
    counted = [day for i, day in enumerate(moons[first:last], first) if i != leap]
    return {month: dt.date.fromordinal(counted[month + 1]) for month in range(1, 11)}


def general_holidays(year: int) -> list[dt.date]:
    """The general holidays of a year but for ordinary Sundays, by the rules in force since 2012.

    A holiday on a Sunday, or on the day of another, moves to the next free day.
    """
    months, day = lunar_months(year), dt.timedelta(days=1)
    named = [dt.date(year, 1, 1), *(months[1] + i * day for i in range(3)), dt.date.fromordinal(_reaches(15, dt.date(year, 4, 2))),
             easter(year) - 2 * day, easter(year) - day, easter(year) + day, dt.date(year, 5, 1), months[4] + 7 * day, months[5] + 4 * day,
             dt.date(year, 7, 1), months[8] + 15 * day, dt.date(year, 10, 1), months[9] + 8 * day, dt.date(year, 12, 25), dt.date(year, 12, 26)]
    taken: set[dt.date] = set()
    moved = []
    for holiday in named:
        if holiday.weekday() == 6 or holiday in taken:
            moved.append(holiday)
        else:
            taken.add(holiday)
    for holiday in moved:
        while holiday.weekday() == 6 or holiday in taken:
            holiday += day
        taken.add(holiday)
    return sorted(taken)
