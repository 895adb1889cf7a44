"""Generate small random feeds with nulls, NaNs, duplicates and edge-case strings.

All data, including the malformed pages, is synthetic. The only constraint is the one the publishers
guarantee: in the hospital, deaths, test and case feeds, rows with the same key are exact duplicates.
"""

from __future__ import annotations

import csv
import datetime as dt
import io
import itertools
import math
import random

from tests.support import day, make_wide_row

STATE_NAMES = [
    ("NY", "New York", True),
    ("TX", "Texas", True),
    ("QA", 'Île "A", North', True),
    ("QR", "Region West", True),
    ("PR", "Puerto Rico", False),
    ("US", "United States", False),
]
STATE_CODES = ["NY", "NYC", "TX", "QA", "QR", "PR", "US", "XX", "tx ", "", None]
PLACES = [name for _, name, _ in STATE_NAMES] + [
    "New York City",
    "Houston",
    "TEXAS",
    " Texas",
    "",
    "NA",
    None,
]
COUNTY_CODES = [
    "07001",
    "7001",
    "7003.0",
    "07005",
    "110007",
    "09009",
    "11011",
    "",
    None,
]
COUNTY_LISTS = [
    "7003, 07005",
    "07005,110007.0,",
    "110007,13001,13001",
    " ,",
    "𝟘7001,\uffee",
]
SITES = [
    "site a",
    "Site A",
    "estación, sur",
    'the "old"\nplant',
    "",
    "s" * 307,
    "seven77",
    "six666",
    "five5",
    None,
]


class _DirtyDataGenerator(random.Random):
    def hole(self, value, missing_rate: float = 0.06):
        """Replace the value with None (None or NaN for floats) with probability `missing_rate`."""
        if self.random() >= missing_rate:
            return value
        return self.choice([None, math.nan]) if isinstance(value, float) else None

    def dates(self, start: str, end: str, step: int = 1) -> list:
        return [
            day(start, n) for n in range(0, (day(end) - day(start)).days + 1, step)
        ] + [None]

    def download(self, rows, lost: float = 0.04) -> list:
        """Return the rows shuffled, with some dropped, some duplicated and a few duplicated many times."""
        sampled_rows = [
            row
            for row in rows
            for _ in range(self.choices([0, 1, 2, 17], [lost, 0.9, 0.05, 0.004])[0])
        ]
        self.shuffle(sampled_rows)
        return sampled_rows


def generate_edge_case_rows(seed: int) -> dict[str, list]:
    rng = _DirtyDataGenerator(seed)
    return {
        "state_names": STATE_NAMES,
        "hospital_state": rng.download(_generate_hospital_state(rng), lost=0.01),
        "deaths": rng.download(
            (
                date,
                group,
                jurisdiction,
                rng.hole(rng.randrange(90)),
                rng.hole(rng.randrange(80) / 8),
            )
            for date in rng.dates("05-27", "08-05", 7)
            for group in ("weekly", "Weekly", None)
            for jurisdiction in (*PLACES, "New York and New York City", "Region 2")
        ),
        "wastewater": rng.download(_generate_wastewater(rng)),
        "site_crosswalk": [
            (SITES[0], "07001"),
            (SITES[0], "07001"),
            (SITES[0], "09009"),
            (SITES[1], None),
            (SITES[2], "7005"),
            (SITES[3], "11011"),
            (SITES[3], None),
            ("mistyped", "07001"),
            (None, "07003"),
        ],
        "lab_tests": rng.download(
            (
                week,
                level,
                posted_date,
                rng.hole(rng.choice([4.5, 4.5, 6.0])),
                rng.hole(rng.choice([0, 70, 70, 70, 90])),
            )
            for week in rng.dates("06-10", "08-12", 7)
            for level in ("National", "Region 1", None)
            for posted_date in [*rng.dates("06-21", "08-16", 7), day("08-10")]
        ),
        "cases_state": rng.download(
            (date, code, rng.hole(rng.randrange(-5, 400), 0.02), rng.hole(1))
            for date in [*rng.dates("03-29", "07-12", 7), day("05-11")]
            for code in STATE_CODES
        ),
        "hospital_county": rng.download(
            (
                date,
                code,
                *_generate_county_names(rng, code, "County"),
                *(rng.hole(rng.randrange(9) / 2) for _ in range(3)),
            )
            for date in [*rng.dates("04-29", "08-26", 7), day("06-06")]
            for code in [*COUNTY_CODES, *map(str, range(20001, 20020))]
        ),
        "hospital_county_legacy": rng.download(
            (
                date,
                code,
                *_generate_county_names(rng, code, "Parish"),
                rng.hole(50_000),
                rng.hole(rng.randrange(4) * 7.5),
            )
            for date in [*rng.dates("2022-10-06", "05-11", 7), day("03-31")]
            for code in ("07001", "07003", "7005", "110007", "15015", None)
        ),
        "cases_county_wide": list(_generate_wide_cases(rng)),
        "respiratory": rng.download(
            (
                rng.choice(
                    [
                        day("2022-09-24"),
                        day("2022-10-01"),
                        day("2022-10-08"),
                        day("09-30"),
                        None,
                    ]
                ),
                rng.choice(
                    [
                        "Overall",
                        "Overall",
                        "overall",
                        "0-4 y.",
                        "`75+`",
                        "sex",
                        "",
                        "𝒜",
                        "\uffee",
                        None,
                    ]
                ),
                rng.choice(["Overall", "Overall", "Female", None]),
                rng.choice(["Overall", "Overall", "Group A, other"]),
                rng.choice(["Overall", " Metro ", "NA", None]),
                rng.choice(
                    ["net_combined", "net_covid", "net_flu", "net_rsv", "NET_RSV", None]
                ),
                rng.hole(rng.randrange(-1, 6) / 2, 0.2),
                _generate_received_at(rng, day("08-01")),
            )
            for _ in range(2500)
        ),
        "feed_files": list(_generate_pages(rng)),
    }


def _generate_hospital_state(rng: _DirtyDataGenerator):
    for code in STATE_CODES:
        for date in [
            day("2020-07-30"),
            day("2020-07-31"),
            *rng.dates("06-01", "08-10"),
        ]:
            scale = (
                0
                if date is None or date.month == 6 and date.day < 18
                else 2 ** (date.toordinal() // 7 % 4)
            )
            beds = [
                100,
                rng.randrange(120),
                rng.randrange(9),
                rng.choice([0, 10, 10, 10]),
                rng.randrange(7, 12),
                2,
            ]
            admissions = [scale * rng.randrange(2, 5), scale]
            yield (
                date,
                code,
                *(rng.hole(n, 0.03) for n in beds),
                *(rng.hole(n, 0.002) for n in admissions),
            )


def _generate_received_at(
    rng: _DirtyDataGenerator, date: dt.date | None
) -> dt.datetime:
    delay = dt.timedelta(
        days=rng.choice([-1, 1, 2, 2, 3, 3, 4, 30, 31]),
        hours=rng.choice([0, 2.5, 23.75]),
    )
    return dt.datetime.combine(date or day("03-10"), dt.time()) + delay


def _generate_wastewater(rng: _DirtyDataGenerator):
    for site, code, jurisdiction in zip(
        SITES,
        itertools.cycle(COUNTY_CODES),
        itertools.cycle(["Houston", "New York City"]),
    ):
        gap_start = day("03-01", rng.randrange(170))
        for date in rng.dates("01-25", "08-22"):
            if date and 0 <= (date - gap_start).days < 40:
                continue
            for _ in range(rng.choice([0, 1, 1, 1, 2])):
                percentile = rng.choice(
                    [rng.randrange(401) / 4] * 8 + [0.0, 100.0, 999.0, -1.0]
                )
                yield (
                    date,
                    site,
                    rng.choice([jurisdiction] * 30 + PLACES),
                    rng.choice([code] * 40 + [None] * 4 + COUNTY_LISTS),
                    rng.hole(
                        float(rng.choice([rng.randrange(-99, 99)] * 20 + [10**6])), 0.2
                    ),
                    999.0 if date == day("08-22") else rng.hole(percentile),
                    rng.hole(rng.choice([0, -5, 1200, 80_000])),
                    rng.choice(
                        [
                            None,
                            None,
                            "",
                            'diluted, "twice"\r\nthen rerun',
                            "# C:\\lab\\",
                        ]
                    ),
                    _generate_received_at(rng, date),
                )


def _generate_county_names(
    rng: _DirtyDataGenerator, code: str | None, county_type: str
) -> tuple:
    return rng.hole(f'St. "{code}", {county_type} {rng.randrange(3)}'), rng.hole("Peña")


def _generate_wide_cases(rng: _DirtyDataGenerator):
    codes = [
        "7001.0",
        "07001",
        "7003.0",
        "07005",
        "110007.0",
        "15015",
        None,
        None,
        *map(str, range(20001, 20012)),
    ]
    for uid, code in zip(rng.sample(range(100), len(codes)), codes):
        counts = itertools.accumulate(
            rng.choice([0, 0, 1, 5, 40, -3]) * (uid % 9 > 0) for _ in range(100)
        )
        row = make_wide_row(
            uid,
            code,
            day("02-22"),
            [rng.hole(count, 0.01) for count in counts],
            province_state=rng.choice(
                ["New York"] * 5 + ["Texas"] * 3 + ["Nowhere", None]
            ),
            lat=rng.hole(
                rng.choice([0.0, 41.5, 95.0, *(rng.uniform(-90, 90) for _ in range(6))])
            ),
            long_=rng.hole(rng.choice([0.0, 179.9, -179.5, rng.uniform(-180, 180)])),
        )
        yield dict(sorted(row.items()))


def _generate_pages(rng: _DirtyDataGenerator):
    dates = [
        "2023-07-01",
        "2023-07-08T00:00:00.000",
        " 2023-06-03 ",
        "2023-02-30",
        "2023-7-1",
        "pending",
        "",
        "NA",
    ]
    numbers = [
        "1.5",
        "7",
        " 2.25 ",
        "-3",
        ".5",
        "1e2",
        "1e999",
        "12,5",
        "NaN",
        "Infinity",
        "5d",
        "0x1p3",
        "",
        "NA",
    ]
    counts = ["7", "7.0", "-2", " 12 ", "7.5", "12,5", "9" * 25, "n/a", "", "NA"]
    text = [
        "Overall",
        " padded ",
        'say "hi", twice',
        "two\nlines",
        "blank\r\n\r\nline",
        '"',
        "",
        "NA",
        " NA ",
    ]
    codes = ["7001.0", "07001", "110007", "7003, 07005", "", "NA"]
    feeds = {
        "wastewater": {
            "date_end": dates,
            "key_plot_id": text,
            "reporting_jurisdiction": text,
            "county_fips": codes,
            "ptc_15d": numbers,
            "percentile": numbers,
            "Percentile": numbers,
            "note, free": text,
        },
        "respiratory": {
            "week_ending_date": dates,
            **dict.fromkeys(
                ["age_group", "sex", "race_ethnicity"], ["Overall"] * 9 + [""]
            ),
            "site": text[:3],
            "surveillance_network": ["net_covid", "net_flu", " net_rsv", "other", ""],
            "weekly_rate": numbers,
        },
        "cases_county_wide": {
            "FIPS": codes,
            "Combined_Key": text,
            **dict.fromkeys(
                ["1/9/23", "1/10/23", "12/31/22", "02/01/2023", "2/30/23", "13/1/23"],
                counts,
            ),
        },
    }
    bodies = [("deaths", "date_end\n2023-07-01\n")]
    for feed, columns in feeds.items():
        pages = [_generate_page(rng, columns) for _ in range(12)]
        malformed_pages = [
            None,
            None,
            "",
            "\ufeff\r\n\n",
            ",".join(columns),
            "<html>Busy,\ntry again</html>",
        ]
        bodies += [
            (feed, body) for body in (*pages, *pages[:2], pages[0], *malformed_pages)
        ]
    for file_id, (feed, body) in zip(rng.sample(range(999), len(bodies)), bodies):
        yield file_id, feed, _generate_received_at(rng, day("08-01")), body


def _generate_page(rng: _DirtyDataGenerator, columns: dict[str, list[str]]) -> str:
    header = rng.sample(list(columns), len(columns) - rng.choice([0, 0, 1]))
    records = [
        [rng.choice(columns[name]) for name in header] for _ in range(rng.randrange(25))
    ]
    ragged_records = [
        rng.choice([record] * 12 + [record[:-1], [*record, ""], []])
        for record in records
    ]
    page = io.StringIO()
    quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
    csv.writer(
        page, lineterminator=rng.choice(["\n", "\r\n"]), quoting=quoting
    ).writerows([header, *ragged_records])
    return rng.choice(["", "\ufeff", "\n"]) + rng.choice(
        [page.getvalue(), page.getvalue().rstrip()]
    )
