"""Edge-case rows for every input table. All data, including malformed text, is synthetic."""

from datetime import date, timedelta
from math import nan

from tests.support import utc

# Far above the sample tables' IDs, and large enough to lose precision if cast to a double.
FIRST_ID = 2**60 + 1

# Symbols that only differ in case or padding, or that need quoting in a CSV file.
LOOKALIKE_SYMBOLS = ("odd", "ODD", " ODD ", 'O,"D"', "")

HEADER = "Datetime,Open,High,Low,Close,Volume"


def _add_row_ids(rows: list[tuple]) -> list[tuple]:
    return [(FIRST_ID + i, *row) for i, row in enumerate(rows)]


def _date_from_offset(offset_days: int) -> date:
    return date(2023, 12, 1) + timedelta(days=offset_days)


def daily_lines() -> list[tuple]:
    lines = [
        " dAtE ,Open,High,Low,Close,Adj Close,Volume",
        "2023-03-09,,null,NaN,N/A,-,",
        "2023-03-08, 1e1 ,+11.,.5E+1,-0,010,7",
        "2023-03-08, 1e1 ,+11.,.5E+1,-0,010,7",
        "2023-02-30,$12.5,12.5d,Infinity,1e999,0x10,1_000",
        "03/07/2023,١٢,1\t,1\n,1 2,.,e5",
        "0000-01-01,1,2,3,4,5,1234567890123456789",
        "2023-3-7,2,3,4,5,6,7",
        "1500-03-01,3,4,5,6,7,8",
        "2023-03-01,,,,,,",
        "2023-03-02,1,2,3,4,5",
        "2023-03-02,1,2,3,4,5,6,",
        '<html>"Too many requests"\r\n</html>',
        ",,,,,,",
        "",
        None,
    ]
    rows = [("ODD", line) for line in lines]
    rows += [(symbol, "2023-03-01,1,2,nan,NULL,,3") for symbol in LOOKALIKE_SYMBOLS]
    rows += [("HEADER", "Date,Open,High,Low,Close,Adj Close,Volume")]
    rows += [
        ("GAP", f"{_date_from_offset(i)},{i if i in (3, 60) else ''},,1,1,1,1")
        for i in range(70)
    ]
    return _add_row_ids(rows)


def price_files() -> list[tuple]:
    header = "Date,Open,High,Low,Close,Adj Close,Volume"
    bar = "2023-03-01,1,2,3,4,5,"
    files = [
        (
            "a/ODD.csv",
            f"\ufeff{header}\r\n{bar}6\r\n\r\n  \r{bar}7\n{header.upper()}\nshort\n",
        ),
        (
            "b/ODD.CSV",
            '"volume", CLOSE,,close,low,high,open," date"\r1e3,"1" ,,2,3,4,5,2023-03-01',
        ),
        (
            "a.csv/odd.csv",
            f"{header}\n{bar}0.5\n{bar}1e15\n{bar}-999999999999999\n{bar}1,\n,,,,,,",
        ),
        (" ODD .csv.csv", f"{header}\n2023-02-30,$1,1d,Infinity,NaN,-,"),
        ("ODD.csv", f"\ufeff\ufeff{header}\n{bar}1"),
        ("ODD.csv", "Date,Open,High,Low,Close\n2023-03-01,1,2,3,4"),
        *(
            ("ODD.csv", content)
            for content in (None, "", header, "<html>Too many requests</html>")
        ),
        *(
            (name, f"{header}\n{bar}1")
            for name in ("a/.csv", "ODD.csv.part", "ODD.csv/notes.txt")
        ),
    ]
    return _add_row_ids([(path, utc("2024-03-10"), content) for path, content in files])


def daily_bars() -> list[tuple]:
    def make_bar(
        symbol: str, day: date | None, close: float | None, volume: int | None = 100
    ) -> tuple:
        prices = (close, close and close + 1, close and close - 1, close, close)
        return (symbol, day, *prices, volume, utc("2024-03-10"))

    closes = [None, nan, 10, 0, 12, -3, -4, None, None, 120, *range(11, 40), nan]
    rows = [
        make_bar("ODD", _date_from_offset(i), x, 2**40 + i if i % 9 else None)
        for i, x in enumerate(closes)
    ]
    rows += [
        make_bar("ODD", _date_from_offset(20), None),
        make_bar("ODD", None, 5.0),
        make_bar("ODD", None, 5.0),
    ]
    rows += [make_bar("ODD", _date_from_offset(1), None, 2**40 + 1)]
    rows += [
        ("FLAT", _date_from_offset(i), 0.1, 0.1, 0.1, 0.1, None, 0, utc("2024-03-10"))
        for i in range(64)
    ]
    rows += [make_bar("RISING", _date_from_offset(i), 1.0 + i) for i in range(40)]
    rows += [
        make_bar(symbol, _date_from_offset(0), 7.0) for symbol in LOOKALIKE_SYMBOLS
    ]
    rows += [make_bar("COPIED", _date_from_offset(0), 3.0)] * 40
    rows += [
        make_bar("UNDATED", None, 1.0),
        make_bar("EMPTY", _date_from_offset(0), None),
    ]
    return _add_row_ids(rows)


def feed_polls() -> list[tuple]:
    responses = [
        None,
        " \n \n",
        HEADER,
        f"\n{HEADER}\n2024-03-07 09:30:00,1,1,1,1,1",
        "Datetime,Open,High,Low,Close\n2024-03-07 09:30:00,1,1,1,1",
        f"{HEADER}\r\n2024-03-07 09:30:00,1,1,1,1,1",
        "DATE, close ,Close,datetime,LOW,high,open,volume\n"
        "2024-03-07,1,2,2024-03-07 09:30:00,3,4,5,6",
        f"{HEADER}\n2024-03-10 02:30:00,1,1,1,1,1\n\n2024-11-03 01:30:00,2,2,2,2,2\n  \n,\n",
        f"{HEADER}\n2024-03-07 14:30:00+00:00,9,9,9,9,9\n2024-03-07 20:00:00+05:30,,x,NaN,1e2,-1",
        f"{HEADER}\n2024-03-07 25:00:00,1,1,1,1,1\n2024-03-07T09:31:00,1,1,1,1,1\n"
        "2024-03-07 09:32:00,1",
    ]
    polls = [
        ("NO_MODEL", responses[-2]),
        ("FLAT", responses[-3]),
        *(("ODD", r) for r in responses),
    ]
    rows = _add_row_ids(
        [(symbol, utc("2024-11-04"), response) for symbol, response in polls]
    )
    return rows + rows[-4:]


def minute_bars() -> list[tuple]:
    def make_bar(
        symbol: str, minute: int, close: float | None, volume: int | None = 10
    ) -> tuple:
        # The session starts before midnight UTC and runs past it.
        bar_time = utc("2024-03-08 23:45") + timedelta(minutes=minute)
        prices = (close, close and close + 1, close, close)
        return (symbol, bar_time, *prices, volume, utc("2024-03-14"))

    closes = [None, 10, 0, -2, -3, nan, *range(20, 45), 30, None]
    rows = [
        make_bar("ODD", i, close, i or None)
        for i, close in enumerate(closes)
        if i != 12
    ]
    rows += [
        make_bar("ODD", 12, 99.0),
        make_bar("ODD", 7, None),
        make_bar("ODD", -1440, 5.0),
    ]
    rows += [make_bar("FLAT", i, 0.1, 0) for i in range(25)]
    for symbol in (*LOOKALIKE_SYMBOLS, "UNEVEN", "UNKNOWN", "NAN", "NO_MODEL"):
        rows += [make_bar(symbol, 40, 8.0)]
    rows = _add_row_ids(rows)
    return rows + rows[:3]


def trades() -> list[tuple]:
    start = utc("2024-03-13 14:30")

    def make_trade(
        symbol: str,
        offset_seconds: float,
        price: float | None,
        delay_seconds: float = 1,
    ) -> tuple:
        traded_at = start + timedelta(seconds=offset_seconds)
        shares = None if price == 7 else 2**40
        return (
            symbol,
            traded_at,
            price,
            shares,
            traded_at + timedelta(seconds=delay_seconds),
        )

    rows = [
        make_trade("ODD", 0, price) for price in (None, 5.0, 0.0, nan, 6.0, -1.0, None)
    ]
    rows += [make_trade("ODD", 60, 7.0, 660), make_trade("ODD", 60, 8.0, 660.000001)]
    rows += [make_trade("ODD", 59.999999, 9.0)]
    # A trade with an event time about a day after its report time, followed by a normal trade.
    rows += [make_trade("ODD", 86_400, 3.0, -86_300), make_trade("ODD", 130, 4.0, 300)]
    rows += [make_trade("BURST", 5, {2: 1.0, 70: 35.0}.get(i)) for i in range(90)]
    rows = _add_row_ids(rows)
    return rows + rows[:9]


def linear_models() -> list[tuple]:
    return [
        ("ODD", ["sma_5", "close", "log_returns", "close"], [0.0, 0.5, 2.0, 0.52], 0.1),
        ("FLAT", [], [], 0.102),
        ("odd", None, [1.0], 0.0),
        (" ODD ", ["open", None], [1.0, 1.0], 0.0),
        ("", ["open"], [1.0], 0.0),
        ("UNEVEN", ["open"], [1.0, 2.0], 0.0),
        ("UNKNOWN", ["Open"], [1.0], 0.0),
        ("NAN", ["nothing"], [nan], 0.0),
        ("NO_BARS", ["open"], [1.0], nan),
    ]


def desk_predictions() -> list[tuple]:
    rows = [
        ("a", "ODD", _date_from_offset(i), "test" if i % 3 else None, 11.0 + i % 4)
        for i in range(45)
    ]
    rows += [
        ("B", "ODD", _date_from_offset(i), "test", 11.0 + i % 4)
        for i in range(0, 45, 2)
    ]
    rows += [
        ("a", "ODD", _date_from_offset(13), "test", nan),
        ("a", "ODD", None, "test", 1.0),
    ]
    rows += [("a", "FLAT", _date_from_offset(i), "Test", 0.3) for i in range(32)]
    rows += [("a", "RISING", _date_from_offset(i), "train", 0.9 + i) for i in range(8)]
    rows += [
        ("a", "odd", _date_from_offset(0), "test", 7.0),
        ("a", "NO_BARS", _date_from_offset(0), "test", 1.0),
    ]
    rows = _add_row_ids(rows)
    return rows + rows[:5]


def desk_forecasts() -> list[tuple]:
    step = {"forecast": 12.0, "lower_bound": 10.0, "upper_bound": 12.0}
    horizon = [
        step,
        None,
        step,
        {**step, "lower_bound": None},
        {**step, "forecast": nan},
    ]
    horizon += [{**step, "upper_bound": nan}] * 3
    origins = [
        _date_from_offset(-5),
        _date_from_offset(1),
        _date_from_offset(37),
        _date_from_offset(500),
        None,
    ]
    rows = [("ODD", origin, horizon) for origin in origins]
    rows += [
        ("ODD", _date_from_offset(1), None),
        ("ODD", _date_from_offset(1), []),
        ("NO_BARS", _date_from_offset(1), horizon),
    ]
    rows = _add_row_ids(rows)
    return rows + rows[:2]
