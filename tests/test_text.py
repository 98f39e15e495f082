from pyspark.sql import functions as F

from murmur.functions import text as T


def _one(spark, expr, values, schema="s string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr).collect()]


def test_strip_urls_examples(spark):
    cases = {
        "see https://t.co/x1 now": "see now",
        "#tag @bob :) www.example.com/a?b=1": "#tag @bob :)",
        "HTTP://A.B/c": "",
        "great https://t.co/x!": "great",
        "example.com stays": "example.com stays",
        "  two\t\tspaces and\nnewline  ": "two spaces and newline",
        "xhttp://glued.example stays": "xhttp://glued.example stays",
        "(https://a.b/c) end": "( end",
    }
    got = _one(spark, T.strip_urls(F.col("s")), list(cases))
    assert got == list(cases.values())


def test_strip_urls_keeps_null(spark):
    assert _one(spark, T.strip_urls(F.col("s")), [None]) == [None]


def test_retweet_rule(spark):
    rows = [
        (True, "hello"),
        (False, "RT @a hi"),
        (None, "START @noon"),
        (None, "rt @a hi"),
        (False, "plain"),
        (None, None),
    ]
    df = spark.createDataFrame(rows, "retweeted boolean, text string")
    got = [r[0] for r in df.select(T.is_retweet(F.col("retweeted"), F.col("text"))).collect()]
    assert got == [True, True, True, False, False, False]


def test_full_text_prefers_extended(spark):
    df = spark.createDataFrame(
        [("short", ("long",)), ("short", (None,)), ("short", None)],
        "text string, extended_tweet struct<full_text:string>",
    )
    got = [r[0] for r in df.select(T.full_text(F.col("text"), F.col("extended_tweet"))).collect()]
    assert got == ["long", "short", "short"]


def test_words(spark):
    got = _one(spark, T.words(F.col("s")), ["#Zentrix sparkle Kelvara5 night_market Été-2"])
    assert got == [["zentrix", "sparkle", "kelvara5", "night_market", "été", "2"]]


def test_white_space_tokens(spark):
    got = _one(spark, T.white_space_tokens(F.col("s")), ["  a\tb c　d  "])
    assert got == [["a", "b", "c", "d"]]
