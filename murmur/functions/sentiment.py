"""Lexicon-and-rule sentiment scoring, evaluated inside Spark.

A text is split on white space. Each token is looked up lower-cased in the
lexicon, first whole (so emoticons match) and then with its leading and
trailing punctuation removed. Every hit's valence is adjusted, in this order:

1. capitals: an all-capitals hit in a text that also has lower case moves
   away from zero;
2. degree: each booster among the three preceding tokens moves it away from
   zero, each dampener toward zero;
3. negation: a negator among the three preceding tokens flips and damps it,
   once;
4. contrast: hits before the first 'but' are damped, hits after it boosted.

The adjusted valences are summed; a non-zero sum moves away from zero for each
'!' in the text, up to a cap; the sum is then normalised into [-1, 1] with
``S / sqrt(S * S + alpha)`` and rounded half away from zero. A text with no hit
scores 0.0 and a null text scores null.

Lexicon, modifiers and 'but' match whatever the case. Of lexicon tokens that
differ in case alone, the first by code point counts.

The lexicon and the modifiers form one dictionary, which the tokens of all posts
are joined with once. Only the tokens found travel on: they are gathered per
post and scored there. A dictionary of a checked size is broadcast, so its join
moves no token.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from murmur.functions.arrays import exploded
from murmur.functions.lookup import bounded
from murmur.functions.text import white_space_tokens
from murmur.session import checkpoint_root

# Punctuation stripped from token edges: that of ASCII, symbols included, and of Unicode.
EDGE_PUNCTUATION = r"[\p{P}" + "".join("\\" + c for c in string.punctuation) + "]+"
EDGE_PATTERN = f"^{EDGE_PUNCTUATION}|{EDGE_PUNCTUATION}$"


@dataclass(frozen=True)
class Rules:
    """Constants of the scoring rules: the capitals, degree, negation, contrast and
    exclamation adjustments, the normalisation constant ``alpha``, how many
    preceding tokens a modifier reaches, and the rounding digits."""

    caps: float = 0.733
    degree: float = 0.293
    negation: float = -0.74
    before_but: float = 0.5
    after_but: float = 1.5
    exclamation: float = 0.292
    max_exclamations: int = 4
    alpha: float = 15.0
    reach: int = 3
    digits: int = 4
    contrast_word: str = "but"


DEFAULT_RULES = Rules()


def dictionary(lexicon: DataFrame, modifiers: DataFrame) -> DataFrame:
    """``form, token, valence, kind``: one row per lower-cased token of either table.

    ``token`` is the lexicon's own spelling; a token of one table alone has nulls for the other.
    """
    form = F.lower("token").alias("form")
    words = lexicon.dropna(subset=["token", "valence"]).groupBy(form).agg(
        F.min("token").alias("token"), F.min_by(F.col("valence").cast("double"), "token").alias("valence")
    )
    kinds = modifiers.dropna(subset=["token", "kind"]).groupBy(form).agg(F.min_by("kind", "token").alias("kind"))
    return words.join(kinds, "form", "full")


class Scorer:
    """Scores texts with the tables ``lexicon`` (token, valence) and ``modifiers`` (token, kind) under ``Rules``."""

    def __init__(self, lexicon: DataFrame, modifiers: DataFrame, rules: Rules = DEFAULT_RULES):
        checkpoint_root(lexicon.sparkSession)
        self.entries = bounded(dictionary(lexicon, modifiers).checkpoint())
        self.rules = rules

    def score_column(
        self,
        df: DataFrame,
        text: str,
        output: str = "sentiment",
        hits_output: str | None = None,
        key: Sequence[str] = ("id",),
    ) -> DataFrame:
        """Add ``output``, the compound score of column ``text``.

        With ``hits_output``, also add the lexicon tokens that the text hits, one
        per occurrence, in order. ``key`` names columns that identify each row;
        copies of a row get the same score.
        """
        names = {name: f"_key_{place}" for place, name in enumerate(key)}
        scored = self._scores(df.select(*[F.col(k).alias(n) for k, n in names.items()], F.col(text).alias("_text")), list(names.values()))
        same = F.lit(True)
        for name, other in names.items():
            same = same & F.col(name).eqNullSafe(F.col(other))
        joined = df.withColumn("_scorable", F.col(text).isNotNull()).join(scored, same, "left")
        added = {output: F.when(F.col("_scorable"), F.coalesce("_score", F.lit(0.0)))}
        if hits_output:
            added[hits_output] = F.when(F.col("_scorable"), F.coalesce("_hits", F.array().cast("array<string>")))
        return joined.withColumns(added).drop("_scorable", "_score", "_hits", *names.values())

    def _scores(self, texts: DataFrame, key: list[str]) -> DataFrame:
        """``key, _score, _hits`` of the texts with a token of the dictionary."""
        r, text = self.rules, F.col("_text")
        split = texts.select(
            *key,
            white_space_tokens(text).alias("tokens"),
            text.rlike(r"\p{Ll}").alias("has_lower"),
            F.least(F.length(text) - F.length(F.replace(text, F.lit("!"), F.lit(""))), F.lit(r.max_exclamations)).alias("bangs"),
        )
        # Edges are stripped token by token: a second array read here by place could be computed anew for every token.
        each = F.transform(
            "tokens",
            lambda t, i: F.struct(
                i.alias("pos"),
                F.lower(t).alias("whole"),
                F.regexp_replace(F.lower(t), EDGE_PATTERN, "").alias("bare"),
                (t.rlike(r"\p{L}") & ~t.rlike(r"\p{Ll}")).alias("caps"),
            ),
        )
        split = split.withColumn("each", each)
        about = F.struct("has_lower", "bangs", F.array_position("each.bare", r.contrast_word).alias("contrast"))
        tokens = exploded(split.select(*key, about.alias("about"), "each"), F.col("each"), "t", *key, "about")
        whole, stripped = (
            F.struct(F.lit(step).alias("step"), F.col(f"t.{name}").alias("form")) for step, name in enumerate(("whole", "bare"))
        )
        forms = F.when(F.col("t.whole") == F.col("t.bare"), F.array(whole)).otherwise(F.array(whole, stripped))
        found = exploded(tokens, forms, "f", *key, "about", "t").select(
            *key, "about", "t.pos", "t.caps", "f.step", "f.form"
        ).join(self.entries, "form")
        entry = F.struct("pos", "step", "caps", "token", "valence", "kind")
        posts = found.groupBy(*key).agg(F.first("about").alias("about"), F.array_sort(F.collect_set(entry)).alias("found"))
        posts = posts.withColumn("found", self._per_token(F.col("found")))
        posts = posts.withColumn("sum", F.aggregate(self._adjusted(), F.lit(0.0), lambda total, v: total + v))
        total = F.col("sum")
        total = F.when(total != 0, total + F.signum(total) * r.exclamation * F.col("about.bangs")).otherwise(total)
        hits = F.filter(F.transform("found", lambda h: h["token"]), lambda t: t.isNotNull())
        return posts.withColumn("sum", total).select(
            *key, F.round(F.col("sum") / F.sqrt(F.col("sum") * F.col("sum") + r.alpha), r.digits).alias("_score"), hits.alias("_hits")
        )

    @staticmethod
    def _per_token(found: Column) -> Column:
        """One entry per token: what it hits whole goes before what it hits without its edges."""

        def merged(h: Column, i: Column) -> Column:
            after, before = F.get(found, i + 1), F.get(found, i - 1)
            other = F.when(after["pos"] == h["pos"], after)
            own = h["token"].isNotNull()
            return F.when(
                ~F.coalesce(before["pos"] == h["pos"], F.lit(False)),
                F.struct(
                    h["pos"].alias("pos"),
                    h["caps"].alias("caps"),
                    F.when(own, h["token"]).otherwise(other["token"]).alias("token"),
                    F.when(own, h["valence"]).otherwise(other["valence"]).alias("valence"),
                    F.coalesce(h["kind"], other["kind"]).alias("kind"),
                ),
            )

        return F.filter(F.transform(found, merged), lambda h: h.isNotNull())

    def _adjusted(self) -> Column:
        """The adjusted valence of every entry of ``found``; 0 for a modifier."""
        r, contrast = self.rules, F.col("about.contrast")

        def adjust(h: Column, i: Column) -> Column:
            v, sign = h["valence"], F.signum(h["valence"])
            v = v + F.when(h["caps"] & F.col("about.has_lower"), sign * r.caps).otherwise(0.0)
            # No more than ``reach`` entries can stand that close before this one.
            before = [F.get("found", i - step) for step in range(1, r.reach + 1)]
            kinds = [F.when(b["pos"] >= h["pos"] - r.reach, b["kind"]) for b in before]
            steps = sum((F.when(k == "booster", 1).when(k == "dampener", -1).otherwise(0) for k in kinds), F.lit(0))
            v = v + sign * r.degree * steps
            negated = F.coalesce(F.greatest(*[k == "negator" for k in kinds]), F.lit(False))
            v = F.when(negated, v * r.negation).otherwise(v)
            place = h["pos"] + 1
            weight = (
                F.when((contrast == 0) | (place == contrast), 1.0).when(place < contrast, r.before_but).otherwise(r.after_but)
            )
            return F.coalesce(v * weight, F.lit(0.0))

        return F.transform("found", adjust)
