"""Column expressions on hand-made values, including malformed ones."""


from shelfwise.functions import (
    decimal_label,
    display_line,
    dot,
    isbn_normal_form,
    round_half_away,
    seeded_bucket,
    whole_rating,
)


def test_decimal_label(spark):
    values = ["8", " 8", "8 ", "8.0", "8.", ".5", "-1", "+3", "N/A", "", "1e3", "NaN", "Infinity", None, "  ", "8\n"]
    df = spark.createDataFrame([(v,) for v in values], "t string")
    got = [r.v for r in df.select(decimal_label("t").alias("v")).collect()]
    assert got == [8.0, 8.0, 8.0, 8.0, 8.0, 0.5, -1.0, 3.0, None, None, None, None, None, None, None, None]


def test_whole_rating(spark):
    values = ["0", "10", "11", "-1", "7.0", "7.00", "7.", "7.5", " 7 ", "N/A", "", None, "007", "00000000000000000000005", "99999999999"]
    df = spark.createDataFrame([(v,) for v in values], "t string")
    got = [r.v for r in df.select(whole_rating("t").alias("v")).collect()]
    assert got == [0, 10, None, None, 7, 7, 7, None, 7, None, None, None, 7, 5, None]


def test_seeded_bucket_matches_hashlib(spark):
    import hashlib

    pairs = [("1537", "0441172717"), ("808", "000000002X"), ("", "x"), ("ü", "名")]
    df = spark.createDataFrame(pairs, "u string, i string")
    got = [r.b for r in df.select(seeded_bucket(42, "u", "i").alias("b")).collect()]
    want = [int(hashlib.md5(f"42:{u}:{i}".encode("utf-8")).hexdigest()[:8], 16) % 10000 for u, i in pairs]
    assert got == want


def test_dot_and_rounding(spark):
    df = spark.createDataFrame(
        [([1.0, 0.0], [2.5, 0.0]), ([0.5, 2.0], [1.0, 3.0]), (None, [1.0, 1.0]), ([0.0, 0.0], [1.0, 1.0])],
        "a array<float>, b array<float>",
    )
    rows = df.select(dot("a", "b").alias("p")).select("p", round_half_away("p").alias("r")).collect()
    assert [(r.p, r.r) for r in rows] == [(2.5, 3.0), (6.5, 7.0), (None, None), (0.0, 0.0)]
    neg = spark.createDataFrame([(-2.5,), (3.5,), (10.6,)], "x double").select(round_half_away("x").alias("r"))
    assert [r.r for r in neg.collect()] == [-3.0, 4.0, 11.0]


def test_isbn_normal_form_and_display(spark):
    df = spark.createDataFrame(
        [(" 0-11-177579-x ", "Alpha, Beta", 1), ("123456789X", None, 20)], "isbn string, title string, rank int"
    )
    rows = df.select(
        isbn_normal_form("isbn").alias("n"),
        display_line("title", "isbn", "rank").alias("line"),
        display_line("title", "isbn").alias("web"),
    ).collect()
    assert rows[0].n == "011177579X"
    assert rows[0].line == "1. Alpha, Beta (ISBN:  0-11-177579-x )"
    assert rows[1].line == "20. None (ISBN: 123456789X)"
    assert rows[1].web == "None (ISBN: 123456789X)"
    assert rows[0].web == "Alpha, Beta (ISBN:  0-11-177579-x )"
