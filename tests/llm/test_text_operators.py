"""Text operators against brute-force versions, on small rows made up here and on the test tables."""

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shortfall.llm import fingerprints, language, mixing, near_duplicates, packing, quality_model, quality_rules, queries
from shortfall.llm.html_text import extract_articles, main_text
from shortfall.llm.token_files import pack_ids, read_token_files, unpack_ids, write_token_files
from shortfall.llm.tokens import Encoder, count_tokens, token_count, tokenizer_path
from tests.conftest import data_dir

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, part int, id int"
TOKENIZER = tokenizer_path("byte_bpe_50k.json")


def words_of(text):
    return WORD.findall(text or "")


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Made-up rows: nulls in every column, empty and long texts, copies, a repeated row, and columns named like results."""
    base = " ".join(f"word{i}" for i in range(60))
    near = base.replace("word59", "other")
    texts = [None, "", " \n\t", "one", "One", base, base, near, base.upper(), "漢字 with  no break <|endoftext|> it's",
             "line one\nline one\n\nline two", "again " * 500, "x" * 30000, " ".join(f"long{i % 997}" for i in range(40000))]
    rows = [(i * 3, t, "en" if i % 2 else None, None if i % 3 else "host", None, "k", i, None) for i, t in enumerate(texts)]
    rows.append(rows[5])
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def library():
    import tokenizers

    return tokenizers.Tokenizer.from_file(TOKENIZER)


def ids_of(library, text, end):
    return np.array(library.encode(text or "", add_special_tokens=False).ids + [end], "<u4")


def test_encoder_equals_library_on_random_characters(library):
    rng = np.random.default_rng(3)
    signs = ["a", "B", "é", " ", " ", "\n", "\t", "'s", "'", ".", ",", "1", "漢", "　", " ", "<|endoftext|>", "ß", " the"]
    texts = ["".join(rng.choice(signs, rng.integers(0, 25))) for _ in range(3000)] + [None, ""]
    ids, bounds = Encoder(TOKENIZER).encode(pa.array(texts))
    for i, text in enumerate(texts):
        assert ids[bounds[i]:bounds[i + 1]].tolist() == ids_of(library, text, 0)[:-1].tolist(), repr(text)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "piece_bpe_32k.model"])
def test_other_tokenizers(name):
    texts = ["Hello  world, it's", None, "", "naïve text\nagain"]
    counts = Encoder(tokenizer_path(name)).count(pa.array(texts))
    if name.endswith(".model"):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=tokenizer_path(name))
        expected = [len(model.encode(t or "")) for t in texts]
    else:
        import tokenizers

        model = tokenizers.Tokenizer.from_file(tokenizer_path(name))
        expected = [len(model.encode(t or "", add_special_tokens=False).ids) for t in texts]
    assert counts.tolist() == expected


def test_token_counts(odd_docs, no_docs, library):
    rows = count_tokens(odd_docs, TOKENIZER, 512).join(odd_docs.select("doc_id", "text").distinct(), "doc_id").collect()
    assert len(rows) == odd_docs.count()
    for r in rows:
        n = len(ids_of(library, r.text, 0)) - 1
        assert (r.n_tokens, r.n_bytes, r.over_limit) == (n, len((r.text or "").encode()), n > 512)
    assert count_tokens(no_docs, TOKENIZER, 512).count() == 0


@pytest.mark.parametrize("count", [0, 1, 127, 128, 129, 3000])
@pytest.mark.parametrize("top", [1, 50257, 2**32 - 1])
def test_packed_blocks_round_trip(count, top):
    ids = np.random.default_rng(count).integers(0, top, count, dtype=np.uint32)
    ids[::40] = top
    assert (unpack_ids(pack_ids(ids)) == ids).all()


def test_token_files_round_trip(spark, odd_docs, no_docs, library, scratch_dir):
    write_token_files(odd_docs, f"{scratch_dir}/a", TOKENIZER, end_id=0)
    rows = read_token_files(spark, f"{scratch_dir}/a").orderBy("start").collect()
    texts = sorted(((r.doc_id, r.text) for r in odd_docs.collect()), key=lambda r: (r[0], r[1] or ""))
    start = 0
    assert len(rows) == len(texts)
    for r, (doc_id, text) in zip(rows, texts):
        ids = ids_of(library, text, 0)
        assert (r.doc_id, r.start, bytes(r.ids)) == (doc_id, start, ids.tobytes())
        start += len(ids)
    write_token_files(no_docs, f"{scratch_dir}/b", TOKENIZER, end_id=0)
    assert read_token_files(spark, f"{scratch_dir}/b").count() == 0


def test_packing_places_every_id_once(spark, odd_docs, no_docs, library):
    docs = odd_docs.dropDuplicates(["doc_id"])
    pieces = packing.pack_documents(docs, TOKENIZER, end_id=1).toPandas().sort_values(["doc_id", "start"])
    for r in docs.collect():
        own = pieces[pieces.doc_id == r.doc_id]
        assert b"".join(map(bytes, own.ids)) == ids_of(library, r.text, 1).tobytes()
        assert own.start.tolist() == (own.length.cumsum() - own.length).tolist()
    pieces = pieces.sort_values(["sequence_id", "offset"])
    packed = pieces.groupby("sequence_id").length
    assert packed.sum().max() <= 2048
    assert (packed.cumsum() - pieces.length == pieces.offset).all()
    assert packing.pack_documents(no_docs, TOKENIZER, end_id=1).count() == 0


def test_packing_wastes_little(spark):
    sizes = queries.packed_sequences(spark, data_dir("sf0.01")).groupBy("sequence_id").agg(F.sum("length").alias("n")).toPandas().n
    assert sizes.sum() > 0.98 * 2048 * len(sizes)


def test_patterns_reach_the_lower_bound():
    histogram = {size: 50 + 7 * (size % 11) for size in range(1, 41)}
    plan = packing.plan_patterns(histogram, room=64)
    total = sum(histogram.values())
    assert plan.per_rest.sum() * total == pytest.approx(sum(s * n for s, n in histogram.items()) / 64, rel=0.01)


def test_language_on_held_out_documents(spark, odd_docs, no_docs):
    docs = queries.documents(spark, data_dir("sf0.01"))
    found = queries.document_languages(spark, data_dir("sf0.01")).join(docs, "doc_id").filter("held_out")
    assert found.filter("lang = lang_pred").count() > 0.97 * found.count()
    assert found.filter("rejected").count() < 0.01 * found.count()
    held_out = F.col("doc_id") % 2 == 0
    odd = {r.doc_id: r for r in language.identify_languages(odd_docs, held_out).collect()}
    assert [odd[i].lang_pred for i in (0, 3, 6)] == ["und"] * 3
    assert all(0 <= r.score <= 1 for r in odd.values())
    assert language.identify_languages(no_docs, held_out).count() == 0


def test_quality_rules(odd_docs, no_docs):
    texts = {r.doc_id: r.text for r in odd_docs.collect()}
    rows = quality_rules.judge_documents(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    for r in rows:
        text, words = texts[r.doc_id] or "", words_of(texts[r.doc_id])
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        seen, repeated = Counter(windows), set()
        for i, window in enumerate(windows):
            if seen[window] > 1:
                repeated.update(range(i, i + 8))
        lines = [line for line in text.split("\n") if words_of(line)]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert r.base_failed == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))
        assert not (r.kept and r.base_failed)
    kept = quality_rules.keep_good(odd_docs)
    assert kept.columns == odd_docs.columns
    assert kept.count() == sum(r.kept for r in rows)
    assert quality_rules.judge_documents(no_docs).count() == quality_rules.keep_good(no_docs).count() == 0


def test_host_verdict_spares_documents_without_faults(spark):
    clean = " ".join(f"w{i}" for i in range(40))
    rows = [(i, clean + " ###### " * 9, None, "bad", None, None, None, None) for i in range(30)]
    rows += [(100 + i, clean, None, "good", None, None, None, None) for i in range(60)]
    rows += [(200, clean, None, "bad", None, None, None, None), (201, clean + " ###### " * 9, None, "good", None, None, None, None)]
    kept = {r.doc_id for r in quality_rules.judge_documents(spark.createDataFrame(rows, SCHEMA)).filter("kept").collect()}
    assert kept == {*range(100, 160), 200, 201}


def test_faults_refuse_documents_of_ordinary_hosts(spark):
    """Made-up texts; all hosts but one fail about as often, so their documents answer for themselves."""
    clean = " ".join(f"w{i}" for i in range(40))
    symbols, lines, few = clean + " ######" * 3, clean + "\nsame" * 3, clean + " ######"
    rows = [(h * 100 + i, symbols if i < 3 + h % 3 else lines if i < 6 + h % 3 else clean, None, f"host{h}", None, None, None, None)
            for h in range(8) for i in range(40)]
    rows += [(5000 + i, symbols if i < 36 else clean, None, "bad", None, None, None, None) for i in range(40)]
    rows += [(6000, few, None, "host0", None, None, None, None), (6001, few, None, "bad", None, None, None, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    expected = {r[0] for r in rows if r[1] == clean} | {6000}
    assert {r.doc_id for r in quality_rules.judge_documents(docs).filter("kept").collect()} == expected
    assert {r.doc_id for r in quality_rules.keep_good(docs).collect()} == expected


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_near_duplicates_equal_brute_force(spark, scale):
    if not os.path.isdir(data_dir(scale)):
        pytest.skip("no such tables")
    docs = queries.documents(spark, data_dir(scale))
    check_groups(near_duplicates.near_duplicates(docs), docs)


def test_near_duplicates_of_odd_rows(odd_docs, no_docs):
    check_groups(near_duplicates.near_duplicates(odd_docs), odd_docs)
    kept = near_duplicates.keep_first(odd_docs)
    assert sorted(kept.columns) == sorted(odd_docs.columns)
    assert near_duplicates.near_duplicates(no_docs).count() == 0


def test_rows_without_an_id_are_no_duplicates(spark):
    text = " ".join(f"word{i}" for i in range(30))
    rows = [(1, text), (2, text), (None, text), (None, text), (None, "alone"), (None, None)]
    kept = near_duplicates.keep_first(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter(map(tuple, kept)) == Counter([rows[0], *rows[2:]])


def test_near_duplicates_among_documents_that_quote_one_passage(spark):
    """Made-up texts, 70 to 90 % alike, of which only some are linked."""
    pick = random.Random(5)
    passage = [f"quoted{i}" for i in range(80)]
    rows = [(i, " ".join(passage + [f"w{pick.randrange(12)}" for _ in range(pick.randrange(6, 18))])) for i in range(150)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    check_groups(near_duplicates.near_duplicates(docs), docs)
    # Tails that no other document shares, around the limit of ten shingles.
    rows = [(i, " ".join(passage + [f"own{i}-{k}" for k in range(9 + i % 6)])) for i in range(150)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    check_groups(near_duplicates.near_duplicates(docs), docs)


def check_groups(found, docs):
    sets = {}
    for r in docs.collect():
        words = words_of(re.sub("[A-Z]", lambda m: m[0].lower(), r.text or ""))
        sets[r.doc_id] = set(zip(words, words[1:])) if len(words) > 1 else {(w,) for w in words}
    group = {i: i for i in sets}
    ids = sorted(sets, key=lambda i: len(sets[i]))
    for x, a in enumerate(ids):
        for b in ids[x + 1:]:
            if 100 * len(sets[a]) < 80 * len(sets[b]):
                break
            if sets[a] and group[a] != group[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {i: new if g == old else g for i, g in group.items()}
    for r in found.collect():
        assert (r.component_id, r.n_shingles, r.kept) == (group[r.doc_id], len(sets[r.doc_id]), group[r.doc_id] == r.doc_id)


def test_fingerprints(odd_docs, no_docs, spark):
    docs = odd_docs.dropDuplicates(["doc_id"])
    texts = dict(sorted((r.doc_id, r.text or "") for r in docs.collect()))
    following = dict(zip(texts, [*list(texts)[1:], min(texts)]))
    rows = fingerprints.compare_with_edits(docs).collect()
    assert sorted(r.doc_id for r in rows) == list(texts)
    for r in rows:
        text, cut = texts[r.doc_id], len(texts[r.doc_id]) // 4
        edited = text[:len(text) - cut] + texts[following[r.doc_id]][:cut]
        assert (r.n_chars, r.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
    assert len({r.fingerprint for r in rows if texts[r.doc_id] == texts[15]}) == 1
    assert fingerprints.compare_with_edits(no_docs).count() == 0
    assert fingerprints.compare_with_edits(docs.filter("doc_id = 15")).count() == 1


def test_likeness_is_that_of_runs_of_words():
    """The likeness of made-up texts against exact counts of their runs, also where a text says one thing very often."""
    def runs(text):
        lines = [line.split() for line in text.split("\n")]
        return Counter(tuple(words[i:i + fingerprints.RUN]) for words in lines for i in range(len(words)))

    base = [f"w{i % 701}" for i in range(3000)]
    for a, b in [("same " * 40_000, "same " * 30_000 + "other"), (" ".join(base), " ".join(base[:2250])), (" ".join(base[:700]), "x y z\n" * 50)]:
        x, y = runs(a), runs(b)
        exact = sum(x[r] * y[r] for r in x) / math.sqrt(sum(n * n for n in x.values()) * sum(n * n for n in y.values()))
        found = fingerprints.likeness(*(fingerprints.fingerprint_vectors(pa.array([t])) for t in (a, b)))[0]
        assert abs(found - exact) < 0.2
    assert fingerprints.likeness(*[fingerprints.fingerprint_vectors(pa.array(["a b\n\nc", None]))] * 2).tolist() == [1.0, 1.0]


def test_fingerprints_add_up():
    whole, start, end, turned = (fingerprints.fingerprint_vectors(pa.array([t]))
                                 for t in ("a b c d\ne f g", "a b c d", "e f g", "e f g\n\na b c d"))
    for x, y in ((whole, fingerprints.add(start, end)), (whole, turned), (start, fingerprints.subtract(whole, end))):
        assert fingerprints.as_text(x) == fingerprints.as_text(y)


def test_quality_model_on_held_out_labels(spark, odd_docs, no_docs):
    labels = spark.read.parquet(f"{data_dir('sf0.1')}/labels.parquet")
    found = queries.document_quality(spark, data_dir("sf0.1")).filter("held_out").join(labels, "doc_id").toPandas()
    assert (found.predicted == found.quality).mean() > 0.97
    none = labels.limit(0)
    scores = [r.score for r in quality_model.score_quality(odd_docs, none, F.lit(False)).collect()]
    assert len(scores) == odd_docs.count() and set(scores) == {0.5}
    assert quality_model.score_quality(no_docs, none, F.lit(False)).count() == 0


def test_quality_depends_on_the_text_alone():
    weights = np.random.default_rng(3).normal(size=(2, quality_model.FEATURES))
    model = quality_model.QualityModel(weights[0], weights[1] ** 2, 0.1, 1.0, 0.0)
    texts = ["ab", "", None, "xyz", "é", "two two", "a longer text", "ab"]
    together = model.scores(pa.array(texts, pa.string()))
    alone = [model.scores(pa.array([text], pa.string()))[0] for text in texts]
    assert together.tolist() == alone


def test_mix_fills_siblings_first(spark, odd_docs, no_docs):
    tokens = {("a", "x"): 100, ("a", "y"): 1000, ("b", "z"): 1000}
    leaves = spark.createDataFrame([(*k, v) for k, v in tokens.items()], "domain string, lang string, tokens long")
    plan = mixing.Mix(levels=("domain", "lang"), weights={"domain": {"a": 3.0}}, share=800 / 2100)
    given = {(r.domain, r.lang): round(r.budget) for r in mixing.budgets(leaves, plan).collect()}
    assert given == {("a", "x"): 100, ("a", "y"): 500, ("b", "z"): 200}
    mix = mixing.Mix(levels=("lang", "source"), passes=2)
    drawn = mixing.mix_documents(odd_docs, token_count("text", TOKENIZER), mix)
    assert drawn.count() == odd_docs.count() and drawn.filter("copies not between 0 and 2").isEmpty()
    assert mixing.mix_documents(no_docs, token_count("text", TOKENIZER), mix).count() == 0


PAGE = """<html><head><title>T</title><script>var a = "</p>";</script></head><body class="with-sidebar"><header><h1>Site</h1></header>
<div id="cookie-notice">We use cookies, yes, really, on every page</div><nav><a href=/>Home</a></nav>
<div class="wrap"><div class="content"><h2>Head</h2><p>First, with&nbsp;text &amp; more,
and so on, it is long enough.<p>Second <a href=x>link</a>.<ul><li>one<li>two</ul><form>Sign <input></form></div>
<aside>Side, bar, with, commas</aside><section id="comments"><article class="comment"><p>Nice, post, really, good, yes.</p></article></section>
</div><![odd mark]><footer>f</footer>"""


def test_page_text(spark):
    text = "Head\nFirst, with text & more, and so on, it is long enough.\nSecond link.\none\ntwo"
    pages = spark.createDataFrame([(1, None, PAGE), (2, "u", None), (3, "u", "plain <b>text"), (3, "u", "plain <b>text")],
                                  "page_id long, url string, html string")
    rows = [(r.page_id, r.text, r.n_chars) for r in extract_articles(pages).orderBy("page_id").collect()]
    assert rows == [(1, text, len(text)), (2, "", 0), (3, "plain text", 10), (3, "plain text", 10)]
    assert extract_articles(pages.limit(0)).count() == 0
    assert main_text("<div>" * 5000 + "deep") == "deep"


ARTICLE = "<h1>Head</h1>" + "<p>A paragraph of the article, long enough to count, with commas.</p>" * 4
ARTICLE_TEXT = "Head" + "\nA paragraph of the article, long enough to count, with commas." * 4
LONG_REPLIES = "<div id=comments>" + "<article><p>A reply, which is long, as replies are, and says nothing.</p></article>" * 20 + "</div>"


@pytest.mark.parametrize("page", [
    "<div class='content-sidebar-wrap'><main>{}</main><div class=sidebar><p>Beside, it, all.</p></div></div>",
    "<main><div class='content-sidebar-wrap'><div>{}</div><div class=sidebar><p>Beside, it, all.</p></div></div></main>",
    "<div id='ad-layout'><article>{}</article></div><div class=promo><p>Buy, this, now.</p></div>",
    "<form action=/><div class=top><label>Name</label><input><select><option>One</select><button>Go</button></div><div>{}</div></form>",
    "<form><div>{}</div><div class=newsletter><p>Sign up, today.</p></div>" + LONG_REPLIES + "</form>",
    "<div class='post comments-open'>{}</div><div class=promo><p>Buy this now, and that, and all the rest of it too.</p></div>",
    "<div class='comment-page'>{}</div>",
    "<div class=post>{}</div>" + LONG_REPLIES,
])
def test_page_text_within_marked_wrappers(page):
    """Made-up pages whose article lies in an element that looks like an extra, among real extras."""
    assert main_text(page.format(ARTICLE)) == ARTICLE_TEXT


@pytest.mark.parametrize("page", [
    "<article><section>{}</section><section>{}</section></article>",
    "<main><div><div>{}</div></div><div>{}</div></main>",
    "<main><article><div>{}</div><div>{}</div></article><div><a href=/>More, of, this</a></div></main>",
    "<div class=post><div>{}</div><div>{}</div><div><a href=/>More, of, this</a></div></div>",
    "<section>{}</section><section>{}</section>",
])
def test_page_text_keeps_short_sections(page):
    """Made-up pages with a long and a short section."""
    paragraph = "A long paragraph, " + "with many words, " * 12 + "of the article."
    text = main_text(page.format(f"<p>{paragraph}</p>" * 10, "<h2>Notes</h2><p>A short one.</p>"))
    assert text.split("\n") == [paragraph] * 10 + ["Notes", "A short one."]


def test_page_text_keeps_topics_references_and_formulas():
    """A made-up paper with ids made from its headings, among real extras."""
    links = "".join(f"<li><a href=https://h/{i}>Source {i}</a></li>" for i in range(4))
    jumps = "".join(f"<li><a href=#s{i}>Part {i}</a></li>" for i in range(4))
    page = f"""<nav><a href=/>Home</a></nav><article><h1 id=navigation>Navigation at sea</h1><ul>{jumps}</ul>
        <p>Ships, boats and rafts <svg><title>icon</title></svg><button>Copy</button>find their way by stars, and so on.</p>
        <section id=discussion><h2>4 Discussion</h2><p>With <math><mi>x</mi><mo>=</mo><mn>1</mn>
        <annotation encoding=tex>x = 1</annotation></math> it is, as we see, so.</p></section>
        <section id=references><h2 id=copyright>References</h2><ul>{links}</ul></section>
        <div class=ad><p>Buy a boat, now.</p></div>
        <section id=discussion><h2>Discussion</h2><div class=comment><p>First, and I say so.</p></div></section>
        <section id=comments><h2>Comments</h2><p>Great, thanks.</p></section>
        <section id=newsletter><h2>Newsletter</h2><form><p>Sign up, today.</p></form></section></article>"""
    assert main_text(page).split("\n") == [
        "Navigation at sea", "Ships, boats and rafts find their way by stars, and so on.", "4 Discussion",
        "With x=1 it is, as we see, so.", "References", *(f"Source {i}" for i in range(4))]


def test_checksums_are_those_of_zlib(spark):
    assert spark.range(1).select(F.crc32(F.lit(b"\x01\x00\x00\x00"))).first()[0] == zlib.crc32(b"\x01\x00\x00\x00")
