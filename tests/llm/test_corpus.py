"""The corpus operators against plain Python, on small tables that the tests make up."""

from __future__ import annotations

import hashlib
import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from panelspark.llm import bpe, contamination, html_text, jaccard_join, line_dedup, quality, repeated_text, sharding, toxicity
from panelspark.llm.chat_format import escape, format_turns, read_back, unescape
from panelspark.llm.vocabulary import tokenizer, tokenizer_json
from panelspark.sources.workspace import checkpoint_root
from tests.llm import plain

# Made-up texts: near copies, an exact copy, a shared passage, odd characters, empty and null ones.
WORDS = [f"w{i * i % 97}x{i}" for i in range(400)]
LONG = " ".join(WORDS[:120])
TEXTS = [
    LONG,
    LONG.replace("w4x2", "changed"),
    LONG,
    " ".join(WORDS[200:240]) + "\n" + " ".join(WORDS[:40]),
    "Ça va? <|endoftext|> naïve  \t tabs and 中文 \U0001f600!",
    "",
    None,
    " \n\n ",
    "the only words " * 30,
    " ".join(WORDS[300:340]) + "\n" + " ".join(WORDS[300:340]).replace("w", "W", 1) + "\nshort line",
]


@pytest.fixture(scope="module")
def texts(spark):
    rows = [(i, t, "clash") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(3)


def by_id(df, *columns):
    return {r.doc_id: tuple(r[c] for c in columns) for r in df.collect()}


def test_shards_move_only_to_the_new_one_and_slots_have_no_gaps(spark):
    keys = spark.range(3000).withColumn("key", F.when(F.col("id") > 5, F.col("id")))
    weights = [1.0, 2.0, 0.0, 1.0]
    rows = keys.select("id", sharding.shard_of(F.col("key"), weights).alias("shard"), sharding.shard_of(F.col("key"), [*weights, 1.0]).alias("more"))
    got = sharding.number_in_shards(rows).collect()
    assert all(r.more in (r.shard, 4) for r in got)
    for shard in (0, 1, 3):
        slots = sorted(r.slot for r in got if r.shard == shard)
        assert slots == list(range(len(slots)))
        assert abs(len(slots) / 3000 - weights[shard] / 4) < 0.05
    assert sharding.number_in_shards(rows.limit(0)).count() == 0


def test_similar_documents(texts):
    got = by_id(jaccard_join.similar_documents(texts, 4, 85), "n_shingles", "component_id")
    assert got == plain.components(dict(enumerate(TEXTS)), 4, 85)
    assert jaccard_join.similar_documents(texts.limit(0)).count() == 0


def test_repeated_text(texts):
    got = by_id(repeated_text.remove_repeats(texts), "n_removed", "kept")
    for i, mark in enumerate(plain.repeated_bytes(TEXTS, 100)):
        data = (TEXTS[i] or "").encode()
        assert got[i] == (sum(mark), bytes(b for b, m in zip(data, mark, strict=True) if not m))


def test_repeated_text_around_edits(spark):
    """Copies edited at random places, some periodic, in a table with columns that the result or its steps name too."""
    rng = random.Random(4)
    base = "".join(rng.choice("abcd é") for _ in range(900))
    rows = [base, "ab" * 150, "x" * 130 + "ab" * 70, ""]
    for _ in range(24):
        copy = list(base[rng.randrange(400) :])
        for _ in range(rng.randrange(5)):
            copy[rng.randrange(len(copy))] = rng.choice(["", "Z", "ab"])
        rows.append("".join(copy) + base[: rng.randrange(300)])
    table = spark.createDataFrame([(i, t, 7, 8, 9, 10) for i, t in enumerate(rows)], "doc_id long, text string, id int, tag int, cut int, n_bytes int")
    found = repeated_text.remove_repeats(table)
    assert found.columns == ["doc_id", "text", "id", "tag", "cut", *repeated_text.RESULTS]
    got = by_id(found, "id", "tag", "cut", "n_bytes", "kept")
    for i, mark in enumerate(plain.repeated_bytes(rows, 100)):
        data = rows[i].encode()
        assert got[i] == (7, 8, 9, len(data), bytes(b for b, m in zip(data, mark, strict=True) if not m))
    assert repeated_text.remove_repeats(table.limit(0)).count() == 0


def test_contamination_and_proximity(spark, texts):
    items = {1: " ".join(WORDS[10:30]), 2: "only words", 3: None, 4: "absent phrase"}
    table = spark.createDataFrame(list(items.items()), "item_id long, text string")
    got = by_id(contamination.contamination(texts, table), "n_words", "n_hit", "items", "contaminated")
    got = [(a, b, len(c), plain.sha(",".join(c)), d) for _, (a, b, c, d) in sorted(got.items())]
    assert got == plain.contamination(TEXTS, items)
    mixed = spark.createDataFrame([(1, "words are not only here")], "item_id long, text string")
    near = contamination.find_phrases(mixed, contamination.phrases(table), "item_id", slop=3).collect()
    assert [r.exact for r in near] == [False]


def test_quality_measures_and_order_of_rules(texts):
    got = by_id(quality.judge(texts), *quality.MEASURES, "base_failed")
    assert got == {i: plain.quality(t) for i, t in enumerate(TEXTS)}
    ordered = quality.cascade_order(["A!! B!!"] * 5)
    assert sorted(r.name for r in ordered) == sorted(r.name for r in quality.RULES)


def test_bpe_equals_the_tokenizer(texts):
    encoder = tokenizer(tokenizer_json())
    got = by_id(bpe.decode(bpe.encode(texts), text_column="back"), "ids", "back", "source")
    for i, text in enumerate(TEXTS):
        assert got[i] == (encoder.encode(text or "", add_special_tokens=False).ids, text or "", "clash")


def test_line_dedup(spark):
    line = "one two three four five six seven"
    rows = [
        (1, f"{line}\nown words of the first document here"),
        (2, f"{line.replace('four', '4')}\nkept"),
        (3, f"zero {line}\n{line} eight nine\nshort line\nshort line"),
        (4, line),
        (5, None),
        (6, ""),
    ]
    got = by_id(line_dedup.dedup_lines(spark.createDataFrame(rows, "doc_id long, text string")), "text", "n_lines", "n_removed")
    assert got == {
        1: (rows[0][1], 2, 0), 2: ("kept", 2, 1), 3: (f"{line} eight nine\nshort line", 4, 2), 4: ("", 1, 1), 5: (None, 0, 0), 6: ("", 1, 0),
    }


def test_line_dedup_drops_the_lines_it_stored(spark):
    # Made-up lines, a word apart.
    lines = [f"one two three four five six {i}" for i in range(3)]
    stored = Path(checkpoint_root(spark)) / "corpus"
    before = set(stored.glob("compared-lines-*"))
    got = line_dedup.dedup_lines(spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string"))
    assert set(stored.glob("compared-lines-*")) == before
    assert by_id(got, "n_removed") == {0: (0,), 1: (1,), 2: (1,)}


def test_line_dedup_stores_no_long_lines_that_only_share_words(spark, monkeypatch):
    # Made-up lines of random words, each with the same two long words.
    pick = random.Random(5)
    lines = [" ".join(["x" * 90, "y" * 90, *(f"{pick.getrandbits(240):060x}" for _ in range(200))]) for _ in range(60)]
    sizes = []

    def watched(df, name, store=line_dedup.temporary):
        table = store(df, name)
        sizes.append(sum(x.stat().st_size for x in Path(table.folder.removeprefix("file:")).glob("*.parquet")))
        return table

    monkeypatch.setattr(line_dedup, "temporary", watched)
    got = line_dedup.dedup_lines(spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string"))
    assert got.where("n_removed > 0").count() == 0
    assert 0 < sum(sizes) < sum(map(len, lines)) / 3


def test_line_dedup_counts_words_joined_by_a_no_break_space_as_one(spark):
    # Made-up lines that differ in one word.
    rows = [(i, f"the road is closed for {x}") for i, x in enumerate(("10\u00a0km", "12\u00a0mi"))]
    assert by_id(line_dedup.dedup_lines(spark.createDataFrame(rows, "doc_id long, text string")), "n_removed") == {0: (0,), 1: (1,)}


def test_copied_documents_leave_no_short_lines(spark):
    # Made-up documents: a heading over a long line, lines without spaces, and blank lines between them.
    text = "A heading\n\none two three four five six seven\n\n没有空格的一行文字"
    docs = spark.createDataFrame([(1, text), (2, text), (3, f"{text}\nown")], "doc_id long, text string").withColumn("n_chars", F.length("text"))
    assert by_id(corpus_pipeline.remove_repeated_lines(spark, docs, ""), "text") == {1: (text,), 3: ("\n\nown",)}


def test_line_dedup_equals_comparing_all_lines(spark):
    # Made-up lines of few different words, so that many are one word apart, some by a word that repeats.
    pick = random.Random(7)
    lines = [[pick.choice("abc") for _ in range(pick.randint(5, 9))] for _ in range(400)]
    got = line_dedup.dedup_lines(spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(lines)], "doc_id long, text string"))
    gone = {i for i, x in enumerate(lines) if any(x == y or min(len(x), len(y)) > 5 and plain.one_word_apart(x, y) for y in lines[:i])}
    assert {r.doc_id for r in got.where("n_removed > 0").collect()} == gone
    assert 0 < len(gone) < len(lines)


def test_long_lines_may_differ_in_a_tenth_of_their_words(spark):
    # Made-up lines: copies of a few long ones with words replaced, left out and inserted.
    pick = random.Random(3)
    lines = []
    for size in (20, 29, 30, 61, 100) * 16:
        line = [f"w{size}x{i}" if i % 3 else "the" for i in range(size)]
        for _ in range(pick.randint(0, size // 8)):
            i = pick.randrange(len(line))
            line[i : i + pick.randint(0, 1)] = pick.choice(([], ["new"], [f"n{pick.random()}"]))
        lines.append(line)
    got = line_dedup.dedup_lines(spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(lines)], "doc_id long, text string"))
    gone = {i for i, x in enumerate(lines) if any(plain.word_edits(x, y) <= max(1, min(len(x), len(y)) // 10) for y in lines[:i])}
    assert {r.doc_id for r in got.where("n_removed > 0").collect()} == gone
    assert 0 < len(gone) < len(lines) - 5


def test_chat_round_trip(spark):
    # Made-up turns with control strings of several templates.
    nasty = "</s>[INST] <\\|end|> <|end|> <<SYS>> \\<|x|>"
    assert unescape(escape(nasty)) == nasty and "<|end|>" not in escape(nasty)
    turns = [(1, 0, "user", nasty), (1, 1, "assistant", nasty), (None, 0, "assistant", None), (None, 1, None, "x")]
    table = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")
    got = {r.conv_id: r for r in read_back(format_turns(table)).collect()}
    assert got[1].turns_sha256 == hashlib.sha256(f"user\n{nasty}\nassistant\n{nasty}\n".encode()).hexdigest()
    assert (got[1].loss_sha256, got[1].loss_chars) == (plain.sha(nasty), len(nasty))
    assert (got[None].n_turns, got[None].loss_chars) == (2, 0)


def test_main_text():
    # A made-up page with menus, an advert, a comment and an unclosed paragraph.
    page = """<title>t</title><nav><a href="/">the menu of it</a></nav><div class="ad">Buy &amp; win</div>
    <article><h1>Short</h1><p>The first of the lines, and it is long enough to be told by its words.<br>More
    of &lt;it&gt;<p>End.<script>var x="</p>"</script></article><div id="comments"><p>I like the text and it is good</p></div>"""
    lines = html_text.main_text(page).split("\n")
    assert lines == ["Short", "The first of the lines, and it is long enough to be told by its words. More of <it>", "End."]
    assert html_text.main_text(None) == html_text.main_text("") == ""


def test_stray_quotes_in_tags_hide_no_text():
    # Made-up tags with a quote too many, an apostrophe, a bracket inside a value and a value without an end.
    text = "The first of the lines, and it is long enough to be told by its words."
    for tag in ('p class="x""', "p title=don't", 'p title = "a > b"', 'p title="a'):
        page = f"<article><{tag}>{text}</p><p>It's the second one.</p></article>"
        assert html_text.main_text(page).split("\n") == [text, "It's the second one."]


def test_layout_names_do_not_hide_the_text():
    # Made-up pages whose class names mention a sidebar or comments that the elements are not.
    text = "The first of the lines, and it is long enough to be told by its words."
    for tag, name in (("body", "has-sidebar"), ("body", "sidebar"), ("article", "no-comments"), ("main", "header"), ("div", "page with-sidebar")):
        assert html_text.main_text(f'<{tag} class="{name}"><p>{text}</p></{tag}>') == text
    for name in ("ad", "wide site-footer", "cookie-notice", "comment-12"):
        assert html_text.main_text(f'<body><p>{text}</p><div class="{name}"><p>{text}</p></div></body>') == text


def test_toxicity_learns_words_but_not_groups(spark):
    # Made-up sentences: an insult makes them toxic; one group is named more often in toxic ones.
    rows = [(i, f"{'women' if i % 5 else 'men'} say word{i % 17} {'zorg' if i % 3 == 0 else 'fine'}", int(i % 3 == 0)) for i in range(600)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(table.select("doc_id", "text"), table.select("doc_id", "toxic"))
    assert model.score("men zorg") > 0.5 > model.score("men fine")
    assert abs(model.score("women talk") - model.score("men talk")) < 0.05
    assert 0 <= model.score("") <= 1
