"""Test column expressions against plain Python and pandas reference results."""

import hashlib
from datetime import datetime
from itertools import product
from statistics import NormalDist

import pandas as pd
import pytest
from pyspark.sql.functions import col, lit

from castgauge.functions import (
    arrays,
    baselines,
    calendar,
    frequency,
    numbers,
    text,
    urls,
)
from castgauge.functions.normal import normal_quantile
from tests.builders import INF, NAN, daily_timestamps
from tests.support import LARGE_DATA_CONF, create_df, session_settings


@pytest.fixture
def apply(spark):
    """Return a helper that evaluates a column function on input tuples of the given SQL types."""

    def run(function, types, cases):
        column_names = [f"c{i}" for i in range(len(types))]
        df = create_df(spark, ", ".join(map(" ".join, zip(column_names, types))), cases)
        return df.select(function(*map(col, column_names))).toArrow()[0].to_pylist()

    return run


def test_division_follows_ieee(apply):
    cases = [
        (1.0, 0.0),
        (-1.0, 0.0),
        (0.0, 0.0),
        (INF, INF),
        (1.0, INF),
        (None, 1.0),
        (1.0, None),
        (3.0, 2.0),
    ]
    assert apply(numbers.divide, ["double"] * 2, cases) == [
        INF,
        -INF,
        None,
        None,
        0.0,
        None,
        None,
        1.5,
    ]


def test_forward_fill(apply):
    cases = [
        ([],),
        ([None],),
        ([1.0, 2.0],),
        ([None, None, 3.0, None, INF, None, None, 4.0, None],),
    ]
    expected = [[], [0.0], [1.0, 2.0], [0.0, 0.0, 3.0, 3.0, INF, INF, INF, 4.0, 4.0]]
    assert apply(arrays.forward_fill, ["array<double>"], cases) == expected


def test_finite_and_strictly_increasing_array_checks(apply):
    cases = [
        ([],),
        ([1.0, 2.0],),
        ([1.0, 1.0],),
        ([None],),
        ([1.0, None, 3.0],),
        ([-INF, 0.0],),
        ([2.0, NAN],),
    ]
    assert apply(arrays.all_finite, ["array<double>"], cases) == [
        True,
        True,
        True,
        False,
        False,
        False,
        False,
    ]
    early, late = daily_timestamps(2)
    cases = [
        ([],),
        ([early, late],),
        ([early, early],),
        ([late, early],),
        ([None],),
        ([early, None, late],),
    ]
    assert (
        apply(arrays.rises_strictly, ["array<timestamp_ntz>"], cases)
        == [True] * 2 + [False] * 4
    )


def test_array_mode_returns_smallest_value_on_ties(apply):
    assert apply(
        arrays.commonest, ["array<int>"], [([],), ([5, 2, 5, 2, 9],), ([7, 1, 7],)]
    ) == [None, 2, 7]


def test_seasonal_naive_variants(apply):
    cases = [
        ([1.0, 2.0, 3.0, 4.0], 3, 5),
        ([1.0, 2.0], 3, 3),
        ([], 2, 2),
        ([1.0, None], 2, 3),
    ]
    types = ["array<double>", "int", "int"]
    assert apply(baselines.seasonal_naive, types, cases) == [
        [2, 3, 4, 2, 3],
        [2, 2, 2],
        [0, 0],
        [1, None, 1],
    ]
    assert apply(
        lambda *args: baselines.seasonal_naive(*args, tile_short=True), types, cases
    )[1] == [1, 2, 1]


def test_normal_quantile(apply):
    levels = [1e-15, 1e-6, 0.01, 0.075, 0.1, 0.3, 0.5, 0.9, 0.999]
    actual = apply(normal_quantile, ["double"], [(level,) for level in levels])
    assert actual == pytest.approx(
        [NormalDist().inv_cdf(level) for level in levels], rel=1e-14, abs=0
    )


def test_calendar_advance_matches_pandas_offsets_in_any_time_zone(spark, apply):
    starts = [
        "2024-06-01",
        "2024-06-30 08:15",
        "2023-12-31",
        "2024-02-29",
        "2024-03-09 02:30",
        "2024-01-01",
    ]
    cases = list(
        product(map(datetime.fromisoformat, starts), calendar.STEP_UNITS, [1, 2, 13])
    )
    with session_settings(spark, LARGE_DATA_CONF):
        actual = apply(calendar.advance, ["timestamp_ntz", "string", "bigint"], cases)
    assert actual == [
        pd.Timestamp(start) + n * pd.tseries.frequencies.to_offset(unit)
        for start, unit, n in cases
    ]


FREQUENCIES = {
    "30s": ("second", 30),
    "90min": ("minute", 90),
    "6h": ("hour", 6),
    "2D": ("day", 2),
    "B": ("weekday", 1),
    "2W-TUE": ("week", 2),
    "MS": ("month", 1),
    "2ME": ("month", 2),
    "2QE": ("quarter", 2),
    "YS": ("year", 1),
}


def test_infers_frequency_and_advances_to_next_timestamp(apply):
    grids = [
        list(pd.date_range("2021-03-04 06:00", periods=9, freq=freq).to_pydatetime())
        for freq in FREQUENCIES
    ]
    cases = [(grid[:-1],) for grid in grids]
    types = ["array<timestamp_ntz>"]
    actual = apply(frequency.infer_frequency, types, cases)
    assert [tuple(entry.values()) for entry in actual] == list(FREQUENCIES.values())

    def get_next_timestamp(first, last, unit, multiple):
        return frequency.advance_by_frequency(last, lit(1), unit, multiple, first)

    cases = [
        (grid[0], grid[-2], *expected)
        for grid, expected in zip(grids, FREQUENCIES.values())
    ]
    assert apply(
        get_next_timestamp, ["timestamp_ntz"] * 2 + ["string", "bigint"], cases
    ) == [grid[-1] for grid in grids]


def test_frequency_is_null_for_short_or_irregular_series(apply):
    daily = list(pd.date_range("2021-01-01", periods=9).to_pydatetime())
    cases = [(daily[:2],), (daily[:4] + daily[5:],), ([],)]
    assert all(
        apply(
            lambda timestamps: frequency.infer_frequency(timestamps).isNull(),
            ["array<timestamp_ntz>"],
            cases,
        )
    )


@pytest.mark.parametrize(
    ("reader", "cases"),
    [
        (
            text.to_time,
            {
                "2024-03-10": datetime(2024, 3, 10),
                "2024-03-10 02:30": datetime(2024, 3, 10, 2, 30),
                "2024-03-10T02:30Z": datetime(2024, 3, 10, 2, 30),
                "2024-03-10T02:30:15.25+05:30": datetime(2024, 3, 9, 21, 0, 15, 250000),
                "2024-03-10T23:00:00-0130": datetime(2024, 3, 11, 0, 30),
                **dict.fromkeys(
                    ["2024-02-30", "2024", "10/03/2024", "2024-03-10\n", "", None]
                ),
            },
        ),
        (
            text.to_number,
            {
                "1.5": 1.5,
                "-2e3": -2000,
                ".5": 0.5,
                **dict.fromkeys(["NaN", "inf", "1d", "1,5", ""]),
            },
        ),
        (
            text.to_whole_number,
            {"12": 12, "12.0": 12, **dict.fromkeys(["12.5", "soon", "9" * 30])},
        ),
        (
            text.to_levels,
            {
                "[0.10, 0.30000000000000004]": [0.1, 0.3],
                "[ ]": [],
                None: [],
                "[0.1,]": None,
                "deciles": None,
            },
        ),
    ],
)
def test_text_parsing(apply, reader, cases):
    assert apply(reader, ["string"], [(raw_value,) for raw_value in cases]) == list(
        cases.values()
    )


def test_download_url_selection_uses_configured_hosts(apply):
    hosts = urls.Hosts(
        code="git.test", raw_code="raw.git.test", preprints="papers.test"
    )
    cases = {
        ("https://a.test/x.CSV?v=1#top", None): (
            "https://a.test/x.CSV?v=1#top",
            "homepage",
        ),
        ("HTTP://Git.Test/a/b/blob/main/x.txt", None): (
            "https://raw.git.test/a/b/main/x.txt",
            "code_raw",
        ),
        ("https://papers.test/abs/12.3v2", "https://a.test/x.zip"): (
            "https://papers.test/pdf/12.3v2",
            "preprint_pdf",
        ),
        ("https://a.test/get?file=x.csv", "https://a.test/x.zip"): (
            "https://a.test/x.zip",
            "paper_url",
        ),
        ("https://files.zip", "https://gitxtest/a/b/blob/c"): (
            "https://files.zip",
            "homepage",
        ),
    }
    actual = apply(
        lambda homepage, paper: urls.select_download_url(homepage, paper, hosts),
        ["string"] * 2,
        list(cases),
    )
    assert [tuple(entry.values()) for entry in actual] == list(cases.values())


def test_file_name_extraction(apply):
    cases = {
        ("https://a.test/a%20b.csv?x=/y", None): "a%20b.csv",
        (
            "https://a.test/x",
            "attachment; FILENAME*=utf-8''caf%C3%A9+100%.csv",
        ): "café+100%.csv",
        ("https://a.test/x", 'attachment; filename="two words.csv"'): "two",
        ("https://a.test/", "inline"): hashlib.md5(b"https://a.test/").hexdigest()[:12]
        + ".bin",
    }
    assert apply(urls.file_name, ["string"] * 2, list(cases)) == list(cases.values())
