import random
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from murmur.functions.sentiment import Scorer
from murmur.plans import history
from tests.scoring_reference import score as reference_score

LEXICON = {"good": 2.0, "great": 3.0, "bad": -2.0, "awful": -3.0, ":)": 1.5}
MODIFIERS = {"very": "booster", "slightly": "dampener", "not": "negator"}


def _scorer(spark, lexicon=LEXICON, modifiers=MODIFIERS):
    return Scorer(
        spark.createDataFrame(list(lexicon.items()), "token string, valence double"),
        spark.createDataFrame(list(modifiers.items()), "token string, kind string"),
    )


def _table(spark, root, name):
    return dict(map(tuple, spark.read.parquet(f"{root}/{name}.parquet").collect()))


def _scores(spark, scorer, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    return [r["sentiment"] for r in scorer.score_column(df, "text", key=["i"]).orderBy("i").collect()]


def test_worked_examples(spark):
    scorer = _scorer(spark)
    cases = {
        "is good": 0.4588,
        "is very good!": 0.5551,
        "is not good": -0.3570,
        "is BAD today": -0.5766,
        "is good but awful": -0.6705,
        "is great": 0.6124,
        "is here": 0.0,
        "": 0.0,
        None: None,
    }
    assert _scores(spark, scorer, list(cases)) == list(cases.values())


def test_rules_agree_with_plain_python(spark):
    vocab = list(LEXICON) + list(MODIFIERS) + ["but", "But,", "GOOD!", "Good.", "(bad)", "x", "!!!", "...", "very,", "NOT"]
    rng = random.Random(7)
    texts = [" ".join(rng.choice(vocab) for _ in range(rng.randint(0, 12))) for _ in range(400)]
    texts += ["ALL CAPS GOOD", "good!!!!!!!", "not very slightly good", "but but good", ":) :)"]
    scorer = _scorer(spark)
    got = _scores(spark, scorer, texts)
    want = [reference_score(t, LEXICON, MODIFIERS) for t in texts]
    assert got == want


@settings(max_examples=25, deadline=None)
@given(st.lists(st.sampled_from(["good", "GREAT", "awful", "not", "very", "but", "x!", ":)"]), max_size=15))
def test_scores_stay_in_range(spark, words):
    text = " ".join(words)
    (value,) = _scores(spark, _scorer(spark), [text])
    assert -1.0 <= value <= 1.0
    assert value == reference_score(text, LEXICON, MODIFIERS)


def test_from_tables_matches_on_real_lexicon(spark, sf01):
    lexicon, modifiers = _table(spark, sf01, "lexicon"), _table(spark, sf01, "modifiers")
    scorer = _scorer(spark, lexicon, modifiers)
    posts = spark.read.parquet(f"{sf01}/messages.parquet").selectExpr(
        "offset", "get_json_object(cast(value as string), '$.text') AS text"
    ).where("text IS NOT NULL").orderBy("offset").limit(500)
    texts = [r["text"] for r in posts.collect()]
    got = _scores(spark, scorer, texts)
    want = [reference_score(t, lexicon, modifiers) for t in texts]
    assert got == want


def test_large_lexicon_agrees_with_plain_python(spark):
    rng = random.Random(11)
    big = dict(LEXICON)
    while len(big) < 3000:
        big["".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 6)))] = round(rng.uniform(-3, 3), 1)
    vocab = list(big)[:200] + ["very", "not", "but", "slightly"]
    texts = [" ".join(rng.choice(vocab) for _ in range(rng.randint(1, 15))) for _ in range(300)]
    got = _scores(spark, _scorer(spark, big), texts)
    assert got == [reference_score(t, big, MODIFIERS) for t in texts]


def test_a_dictionary_of_any_size_scores_alike(spark, sf01, monkeypatch):
    from pyspark.sql import functions as F

    tables = [spark.read.parquet(f"{sf01}/{name}.parquet") for name in ("lexicon", "modifiers")]
    texts = spark.read.parquet(f"{sf01}/statuses.parquet").select(
        "id", F.coalesce("extended_tweet.full_text", "text").alias("t")
    ).distinct()
    # Made up for the test: empty and punctuation-only texts.
    texts = texts.unionByName(spark.createDataFrame([(-1, ""), (-2, "!!! ..."), (-3, None)], "id long, t string"))
    a = Scorer(*tables).score_column(texts, "t", "s", hits_output="h")
    monkeypatch.setattr("murmur.functions.lookup.BROADCAST_ROWS", 1)
    b = Scorer(*tables).score_column(texts, "t", "s", hits_output="h")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_copies_and_rows_without_a_key(spark):
    rows = [(1, "not good, :) !"), (1, "not good, :) !"), (2, "x"), (None, "great")]
    got = _scorer(spark).score_column(spark.createDataFrame(rows, "id long, t string"), "t", "s").orderBy("id").collect()
    want = reference_score("not good, :) !", LEXICON, MODIFIERS)
    assert [(r.id, r.s) for r in got] == [(None, 0.6124), (1, want), (1, want), (2, 0.0)]


def test_case_and_unicode_punctuation(spark):
    lexicon = LEXICON | {":D": 2.5, "Nice": 1.0, "nice": 3.0, "naïve": -1.0}
    texts = ["ok :D", "ok :d", "good…", "«good»", "„NAÏVE“ or not", "nice", "NICE day", "“very” good", "good —but— bad"]
    got = _scores(spark, _scorer(spark, lexicon), texts)
    assert got == [reference_score(t, lexicon, MODIFIERS) for t in texts]
    assert got[:2] == [0.6408, 0.5423] and got[2] == got[3] == 0.4588 and got[5] == 0.25
    df = spark.createDataFrame([(1, "NICE :d, good")], "id long, t string")
    assert _scorer(spark, lexicon).score_column(df, "t", hits_output="h").first().h == ["Nice", "good"]


def test_very_long_text(spark):
    text = "not very good, bad but great! " * 20_000
    assert _scores(spark, _scorer(spark), [text]) == [reference_score(text, LEXICON, MODIFIERS)]


def test_rescored_history_agrees_with_plain_python(spark, sf001):
    lexicon, modifiers = _table(spark, sf001, "lexicon"), _table(spark, sf001, "modifiers")
    posts = {(r.path, r.line_no): r for r in history.parse_history_lines(spark, sf001).where("text IS NOT NULL").collect()}
    rows = history.rescore_history(spark, sf001).collect()
    assert len(rows) == len(posts) > 0
    for row in rows:
        post = posts[row.path, row.line_no]
        assert row.stored == post.sentiment
        assert row.rescored == reference_score(post.text, lexicon, modifiers)


def test_hits_alone_need_one_pass_over_the_tokens(spark):
    """Without the score Spark drops what only it needs; what is left must not go through all tokens for each token."""
    posts = spark.createDataFrame([(1, "(good) but not, good!")], "id long, text string")
    hits = _scorer(spark).score_column(posts, "text", hits_output="hits").select("id", "hits")
    plan = hits._jdf.queryExecution().optimizedPlan().toString()
    assert "lambdafunction(struct(" in plan
    assert not re.search(r"lambdafunction\(struct\(.*transform\(", plan)
    assert hits.first()["hits"] == ["good", "good"]
