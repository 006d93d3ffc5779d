"""Lexicon-and-rule sentiment of free text as a token-table Spark job.

The score follows the rule-based compound score of Hutto and Gilbert (2014):

* tokens are the white-space separated pieces of the text, with leading and
  trailing characters other than letters, digits and apostrophes stripped;
  lexicon entries match ignoring case;
* a ``word`` token contributes its valence ``v``; if the token is all
  capitals while the text also has non-capital tokens, ``v`` moves
  ``CAPS_BOOST`` away from zero;
* each ``booster`` 1, 2 or 3 tokens before adds its valence times ``sign(v)``,
  damped by ``BOOSTER_DAMPING``;
* each ``negator`` among the three preceding tokens multiplies ``v`` by
  ``NEGATION_FACTOR``;
* with a ``contrast`` token present, valences before its first occurrence are
  halved and those after it multiplied by 1.5;
* the sum ``s`` gains ``EXCLAIM_BOOST`` per ``!`` (at most four) in the sign of
  ``s``, and ``compound = s / sqrt(s^2 + 15)`` rounded to four places; a text
  without any lexicon word scores 0.

Plan: document-level facts (first contrast position, whether any token is
not all capitals, the ``!`` count) come from regular expressions on the text;
``posexplode`` yields one row per token; word valences come from a broadcast
hash join with the lexicon (its size is checked first); boosters and
negators among the previous three tokens are ``IN``-set tests.  Token
contributions are summed per document by a hash aggregate that combines
map-side, so only one row per document (and never the text) is shuffled.
Everything runs in whole-stage generated code, without Python workers.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


# Rule constants of the compound score: capital emphasis, negation scale,
# per-'!' emphasis with its cap, normalisation constant, and the damping of a
# booster 1, 2 and 3 tokens before the word.
CAPS_BOOST = 0.733
NEGATION_FACTOR = -0.74
EXCLAIM_BOOST = 0.292
EXCLAIM_CAP = 4
NORMALISER = 15.0
BOOSTER_DAMPING = (1.0, 0.95, 0.9)
CONTRAST_BEFORE, CONTRAST_AFTER = 0.5, 1.5

# White space as Python's str.split() sees it (ASCII, Unicode separators and
# the information separators), and the characters stripped from token ends.
WS_CLASS = "\\s\\p{Z}\\x1c-\\x1f\\x85"
WHITESPACE = f"[{WS_CLASS}]+"
TOKEN_EDGE = "^[^\\p{L}\\p{N}']+|[^\\p{L}\\p{N}']+$"
OUTER_WS = f"^[{WS_CLASS}]+|[{WS_CLASS}]+$"
# A token without any cased letter (digits, symbols, emoji): not all capitals.
UNCASED_TOKEN = f"(?:^|[{WS_CLASS}])[^\\p{{Lu}}\\p{{Ll}}\\p{{Lt}}{WS_CLASS}]+(?=[{WS_CLASS}]|$)"

FUNCTION_WORDS_MAX = 10_000


def lexicon_rules(lexicon: DataFrame, max_words: int = FUNCTION_WORDS_MAX) -> dict:
    """Boosters by valence, negators and contrast tokens of a lexicon (lower case).

    These function words become part of the plan; they are a closed class of a language,
    and more than ``max_words`` of them are refused.  Valued words have no limit.
    """
    rows = (lexicon.filter(F.col("kind") != "word")
            .select(F.lower("token").alias("token"), "kind", "valence").limit(max_words + 1).collect())
    if len(rows) > max_words:
        raise ValueError(f"the lexicon has more than {max_words} function words")
    boosters: dict[float, list[str]] = {}
    for r in rows:
        if r["kind"] == "booster":
            boosters.setdefault(float(r["valence"]), []).append(r["token"])
    return {"boosters": boosters,
            "negators": sorted(r["token"] for r in rows if r["kind"] == "negator"),
            "contrast": sorted(r["token"] for r in rows if r["kind"] == "contrast")}


def lexicon_words(lexicon: DataFrame) -> DataFrame:
    """(token, valence) of the lexicon's words, lower-cased, one row per token."""
    words = lexicon.filter(F.col("kind") == "word").select(
        F.lower("token").alias("_lex"), F.col("valence").alias("_val"))
    return words.groupBy("_lex").agg(F.max("_val").alias("_val"))


def _stripped(tok: Column) -> Column:
    return F.regexp_replace(tok, TOKEN_EDGE, "")


def _is_upper(tok: Column) -> Column:
    return (tok == F.upper(tok)) & (tok != F.lower(tok))


def _first_contrast(clean: Column, contrast: Sequence[str]) -> Column:
    """1-based token position of the first contrast token, 0 when there is none."""
    if not contrast:
        return F.lit(0)
    alts = "|".join(re.escape(c) for c in contrast)
    pattern = (f"(?iu)(?:^|[{WS_CLASS}])[^\\p{{L}}\\p{{N}}']*(?:{alts})[^\\p{{L}}\\p{{N}}']*"
               f"(?=[{WS_CLASS}]|$)")
    at = F.regexp_instr(clean, F.lit(pattern))
    before = F.regexp_replace(F.substring(clean, F.lit(1), at - 1), OUTER_WS, "")
    count = F.when(F.length(before) == 0, 0).otherwise(F.size(F.split(before, WHITESPACE)))
    return F.when(at > 0, count + 1).otherwise(0)


def score_texts(df: DataFrame, id_cols: Sequence[str], text: str, lexicon: DataFrame,
                name: str = "compound", partitions: int | None = None) -> DataFrame:
    """Compound score per distinct ``id_cols``: ``(id_cols..., name)``.

    Rows sharing ``id_cols`` are taken as copies of one document (their
    contributions are averaged, so exact repeats count once).  A null text
    scores null.  ``partitions`` spreads the texts over so many tasks first, for inputs
    that are scanned in fewer tasks than there are cores.
    """
    rules = lexicon_rules(lexicon)
    ids = list(id_cols)
    clean = F.regexp_replace(F.col(text), OUTER_WS, "")
    docs = df.select(*ids, clean.alias("_clean"))
    docs = (docs.repartition(partitions) if partitions else docs).withColumns({
        "_fc": _first_contrast(F.col("_clean"), rules["contrast"]),
        "_has_lower": F.col("_clean").rlike("\\p{Ll}") | F.col("_clean").rlike(UNCASED_TOKEN),
        "_bangs": F.length("_clean") - F.length(F.replace(F.col("_clean"), F.lit("!"), F.lit(""))),
        "_strs": F.transform(F.split(F.col("_clean"), WHITESPACE), _stripped),
        "_nul": F.col("_clean").isNull().cast("int"),
    })
    docs = docs.withColumn("_lows", F.transform("_strs", F.lower))
    toks = docs.select(*ids, "_fc", "_has_lower", "_bangs", "_lows", "_nul",
                       F.posexplode_outer("_strs").alias("_pos", "_s"))
    toks = toks.withColumn("_low", F.lower("_s"))
    toks = toks.join(lexicon_words(lexicon), F.col("_low") == F.col("_lex"), "left")
    v = F.col("_val")
    sgn = F.signum(v)
    caps = F.when(_is_upper(F.col("_s")) & F.col("_has_lower"), sgn * CAPS_BOOST).otherwise(0.0)
    boost, negs = F.lit(0.0), F.lit(1.0)
    for k, damp in enumerate(BOOSTER_DAMPING, start=1):
        prev = F.when(F.col("_pos") - k >= 0, F.try_element_at("_lows", F.col("_pos") - k + 1))
        bval = F.lit(0.0)
        for val, words in rules["boosters"].items():
            bval = F.when(prev.isin(words), F.lit(val)).otherwise(bval)
        boost = boost + bval * sgn * damp
        if rules["negators"]:
            negs = negs * F.when(prev.isin(rules["negators"]), F.lit(NEGATION_FACTOR)).otherwise(1.0)
    pos = F.col("_pos") + 1
    fc = F.col("_fc")
    scale = (F.when((fc > 0) & (pos < fc), CONTRAST_BEFORE)
             .when((fc > 0) & (pos > fc), CONTRAST_AFTER).otherwise(1.0))
    contrib = (v + caps + boost) * negs * scale
    agg = toks.groupBy(*ids).agg(
        F.sum(contrib).alias("_sum"), F.count(v).alias("_hits"),
        F.count(F.when(F.col("_pos") == 0, 1)).alias("_copies"),
        F.max("_bangs").alias("_bangs"), F.max("_nul").alias("_null"))
    total = F.col("_sum") / F.greatest(F.col("_copies"), F.lit(1))
    emphasis = F.least(F.col("_bangs"), F.lit(EXCLAIM_CAP)) * EXCLAIM_BOOST
    s = F.when(total != 0, total + F.signum(total) * emphasis).otherwise(total)
    compound = F.round(s / F.sqrt(s * s + NORMALISER), 4)
    score = (F.when(F.col("_null") == 1, F.lit(None).cast("double"))
             .when(F.col("_hits") == 0, F.lit(0.0)).otherwise(compound))
    return agg.select(*ids, score.alias(name))
