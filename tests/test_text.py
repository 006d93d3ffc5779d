from quillcast.operators.text import score_texts

LEXICON = [("good", 1.9, "word"), ("bad", -2.5, "word"), ("weak", -1.9, "word"), ("gain", 1.9, "word"),
           ("loss", -1.8, "word"), ("fall", -1.4, "word"), ("very", 0.293, "booster"),
           ("slightly", -0.293, "booster"), ("not", -0.74, "negator"), ("isn't", -0.74, "negator"),
           ("but", 0.0, "contrast")]


def _scores(spark, texts):
    lex = spark.createDataFrame(LEXICON, "token string, valence double, kind string")
    df = spark.createDataFrame(list(enumerate(texts)), "i int, t string")
    return [r.compound for r in score_texts(df, ["i"], "t", lex).orderBy("i").collect()]


def test_normalisation_of_valence_sums(spark):
    # single words with valence sums -0.6, -2.1 and -1.4, and a text without hits
    lex_extra = [("dip", -0.6, "word"), ("slump", -2.1, "word")]
    lex = spark.createDataFrame(LEXICON + lex_extra, "token string, valence double, kind string")
    df = spark.createDataFrame([(0, "a dip"), (1, "the slump"), (2, "a fall"), (3, "nothing here")],
                               "i int, t string")
    got = [r.compound for r in score_texts(df, ["i"], "t", lex).orderBy("i").collect()]
    assert got == [-0.1531, -0.4767, -0.34, 0.0]


def test_rules(spark):
    got = _scores(spark, ["good", "very good", "not good", "GOOD day", "GOOD", "good but bad",
                          "good!!", "it isn't very good", "“Good,” she said",
                          " good bad ", None, "slightly good"])
    assert got[0] == 0.4404
    assert got[1] == 0.4927
    assert got[2] == -0.3412
    assert got[3] == 0.5622
    assert got[4] == 0.4404
    assert got[5] == -0.5859
    assert got[6] == 0.5399
    assert got[7] == -0.3865
    assert got[8] == 0.4404
    assert got[9] == -0.1531
    assert got[10] is None
    assert got[11] == round((1.9 - 0.293) / ((1.9 - 0.293) ** 2 + 15) ** 0.5, 4)


def test_booster_damping_by_distance(spark):
    got = _scores(spark, ["very x good", "very x y good", "very x y z good"])
    expect = [round(s / (s * s + 15) ** 0.5, 4) for s in (1.9 + 0.293 * 0.95, 1.9 + 0.293 * 0.9, 1.9)]
    assert got == expect


def test_repeated_rows_count_once_and_but_at_start(spark):
    lex = spark.createDataFrame(LEXICON, "token string, valence double, kind string")
    df = spark.createDataFrame([(1, "good but bad"), (1, "good but bad"), (2, "But, good"),
                                (3, "BAD 42"), (4, "BAD GOOD")], "i int, t string")
    got = {r.i: r.compound for r in score_texts(df, ["i"], "t", lex).collect()}
    assert got[1] == -0.5859
    assert got[2] == round(2.85 / (2.85 ** 2 + 15) ** 0.5, 4)
    assert got[3] == round(-3.233 / (3.233 ** 2 + 15) ** 0.5, 4)
    assert got[4] == round(-0.6 / (0.36 + 15) ** 0.5, 4)


def test_long_text_scores_whole_text(spark):
    text = " ".join(["filler"] * 5000 + ["bad"])
    assert _scores(spark, [text])[0] < 0


def _python_score(text, lex):
    """Literal per-document implementation of the rules, used as an independent check."""
    import math
    import re as _re
    toks = text.split()
    stripped = [_re.sub(r"^[^\w']+|[^\w']+$", "", t.replace("_", "\x00")).replace("\x00", "_")
                for t in toks]
    stripped = [_re.sub(r"^_+|_+$", "", s) if s.strip("_") == "" else s for s in stripped]
    low = [s.lower() for s in stripped]
    kind = [lex.get(w, (None, None))[0] for w in low]
    val = [lex.get(w, (None, None))[1] for w in low]
    has_lower = any(not s.isupper() for s in stripped)
    fc = next((i + 1 for i, k in enumerate(kind) if k == "contrast"), 0)
    total, hits = 0.0, 0
    for i, k in enumerate(kind):
        if k != "word":
            continue
        hits += 1
        v = val[i]
        sg = (v > 0) - (v < 0)
        if stripped[i].isupper() and has_lower:
            v += sg * 0.733
        for d, damp in zip((1, 2, 3), (1.0, 0.95, 0.9)):
            if i - d >= 0 and kind[i - d] == "booster":
                v += val[i - d] * sg * damp
        for d in (1, 2, 3):
            if i - d >= 0 and kind[i - d] == "negator":
                v *= -0.74
        if fc and i + 1 < fc:
            v *= 0.5
        elif fc and i + 1 > fc:
            v *= 1.5
        total += v
    if hits == 0:
        return 0.0
    if total != 0:
        total += math.copysign(min(text.count("!"), 4) * 0.292, total)
    return total / math.sqrt(total * total + 15)


def test_scores_match_a_brute_force_scorer_on_landed_articles(spark, sf01):
    from quillcast.sources.news import complete_articles
    from quillcast.sources.tables import read_table
    lex_df = read_table(spark, sf01, "lexicon")
    lex = {r.token.lower(): (r.kind, r.valence) for r in lex_df.collect()}
    arts = complete_articles(read_table(spark, sf01, "articles")).dropDuplicates(["article_id", "abstract"])
    got = {(r.article_id, r.abstract): r.compound
           for r in score_texts(arts, ["article_id", "abstract"], "abstract", lex_df).collect()}
    bad = [(k, v, _python_score(k[1], lex)) for k, v in got.items()
           if abs(v - _python_score(k[1], lex)) > 0.00051]
    assert len(got) > 1000 and not bad, bad[:3]
