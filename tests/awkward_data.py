"""A synthetic dataset that reproduces the data quality problems found in real files."""

import random
from pathlib import Path

from tests.builders import day, feed_row, nav_row, scheme, write_tables

BAD_PRICES = [
    None,
    "",
    "N.A.",
    "NaN",
    "1,000.5",
    "1e20",
    "0",
    "-4",
    "0.00004",
    "\t7",
    "١٢",
]
BAD_DATES = [None, "", "2024-02", "2023-02-29", "05-Sep-2026", "2024-1-5", "20240105"]
LAST_DAY = 978
HOT_SCHEME = 2**40


def _schemes(rng: random.Random) -> list[dict]:
    def make_random_scheme(code):
        return scheme(
            code,
            scheme_name=rng.choice(
                [f'"Oak", {code} Fund\nDirect', "Elm Fund - Reg - (D)", None]
            ),
            isin=rng.choice([None, "-", f" zz00000000{rng.randrange(10, 40)} "]),
            isin2=rng.choice(["NA", f"ZZ00000000{rng.randrange(10, 40)}"]),
            amc=rng.choice(["Alder", "Alder ", "ALDER", "Birch", "", None]),
            category=rng.choice(["Index", "Index", None]),
            category_sub=rng.choice(["Broad", None]),
            category_group_clean=rng.choice(
                ["Equity Scheme", "Equity Scheme", "Debt Scheme", ""]
            ),
            scheme_plan=rng.choice(
                ["Direct"] * 9 + ["Regular", "Regular", "direct", None]
            ),
            scheme_option=rng.choice(["Growth"] * 9 + ["IDCW", "Growth ", None]),
            is_active=rng.choice([True] * 9 + [False, None]),
            is_stale=rng.choice([True, False, None]),
            first_date=rng.choice(
                [str(day(rng.randrange(-1500, 1100))), rng.choice(BAD_DATES)]
            ),
            last_date=rng.choice(["2026-09-05", " 2026-09-04 ", None]),
            aaum_cr_quarterly_avg=rng.choice(
                ["12.5", " 1e2", "-", "1,234.50", "1e999", None]
            ),
        )

    rows = [
        make_random_scheme(code) for code in [*range(1, 61), *range(1, 12), None, None]
    ]
    return [*rows, *rows[:3], scheme(HOT_SCHEME)]


def _history(rng: random.Random, code: int) -> list[tuple]:
    step = rng.choice([1, 7, 7, 30])
    length = 330 if step == 1 else rng.choice([1, 2, 3, 70, 170, 280])
    nav = rng.uniform(10, 90)
    noise = rng.choice([0, 0.002, 0.02, 0.02, 0.1])
    rows = []
    break_index = rng.randrange(length * 4)
    for i, day_offset in enumerate(
        range(LAST_DAY - step * (length - 1), LAST_DAY + 1, step)
    ):
        nav *= (
            rng.choice([10, 100, 0.1, 0.01, 2])
            if i == break_index
            else 1 + rng.gauss(0, noise)
        )
        rows.append(
            nav_row(
                code, day_offset, rng.choice(BAD_PRICES) if rng.random() < 0.1 else nav
            )
        )
    return rows


def write_edge_case_tables(data_dir: Path) -> str:
    rng = random.Random(11)
    navs = [row for code in range(4, 66) for row in _history(rng, code)]
    navs += [
        nav_row(HOT_SCHEME, rng.randrange(900, 960), rng.uniform(9, 11))
        for _ in navs[::2]
    ]
    navs += [
        nav_row(code, text, 5)
        for code in (None, 7)
        for text in [*BAD_DATES, " 2026-09-05"]
    ]
    navs += rng.sample(navs, 200)
    rng.shuffle(navs)
    feed = [
        feed_row(
            feed_id,
            24 * LAST_DAY + rng.randrange(0, 96, 12),
            rng.choice([None, 999, HOT_SCHEME, *range(1, 30)]),
            rng.choice(
                [rng.choice(BAD_DATES), 608, *range(LAST_DAY - 1, LAST_DAY + 4)]
            ),
            rng.choice([rng.choice(BAD_PRICES), 10, 40, 41, 45]),
        )
        for feed_id in range(300)
    ]
    return write_tables(
        data_dir,
        nav_history=navs,
        scheme_master=_schemes(rng),
        nav_feed=feed + rng.sample(feed, 30),
        scheme_blocklist=[
            (None, "no code"),
            (5, None),
            (5, "again"),
            (20, None),
            (777, None),
        ],
    )
