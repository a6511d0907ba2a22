"""Operators on small made-up texts, against plain-Python versions of what they promise."""

import os
import random
import re
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillsight.llm import bpe, decontamination, language, licenses, main_text, near_duplicates, quality, repeated_text, sharding, token_counts

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
SPACED = re.compile(r"[^\x20\x09-\x0D]+")
PLAIN = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SCHEMA = "doc_id long, text string, lang string"
WORD_BPE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def made_up_rows(seed: int = 3, n: int = 120) -> list[tuple]:
    """Random words with copies, edited copies, shared passages and odd rows."""
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choices("abcdeéxyz", k=rng.randrange(1, 8))) for _ in range(400)]
    rows, texts = [], []
    for i in range(n):
        words = rng.choices(vocabulary, k=rng.choice([5, 40, 200, 900]))
        if texts and rng.random() < 0.5:
            words = rng.choice(texts).split()
            for _ in range(rng.randrange(0, 1 + len(words) // 30)):
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
        if texts and rng.random() < 0.3:
            words += rng.choice(texts).split()[:60]
        texts.append(rng.choice([" ", "  ", "\n"]).join(words))
        rows.append((i, texts[-1], "xx"))
    return [*rows, (n, None, None), (n + 1, "", None), (n + 2, " \n", None), (n + 3, "Aa", "xx"), (n + 3, "Aa", "xx"), (n + 4, "ab" * 300, None), (n + 5, "ab" * 300 + "c", None)]


@pytest.fixture(scope="module")
def rows():
    return made_up_rows()


@pytest.fixture(scope="module")
def documents(spark, rows):
    # A further column whose name an operator might use for itself.
    return spark.createDataFrame(rows, SCHEMA).withColumn("id", F.lit("x")).repartition(5).checkpoint()


@pytest.fixture(scope="module", autouse=True)
def shared_folder(spark, tmp_path_factory):
    spark.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))


@pytest.mark.parametrize(("k", "percent"), [(3, 90), (5, 80)])
def test_near_duplicates_lose_no_link(documents, rows, k, percent):
    sets = {}
    for i, text, _ in rows:
        words = SPACED.findall((text or "").translate(LOWER))
        sets[i] = {tuple(words[j : j + k]) for j in range(max(1, len(words) - k + 1))} if words else set()
    parent = {i: i for i in sets}

    def top(i):
        return i if parent[i] == i else top(parent[i])

    for a in sets:
        for b in sets:
            if a < b and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) > 0:
                low, high = sorted((top(a), top(b)))
                parent[high] = low
    got = near_duplicates.near_duplicates(documents, near_duplicates.Similarity(k, percent)).collect()
    assert len(got) == len(rows)
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in got} == {(i, len(s), top(i)) for i, s in sets.items()}


@pytest.mark.parametrize(("k", "percent"), [(3, 90), (5, 80)])
def test_signatures_do_not_depend_on_the_other_texts_of_a_slice(k, percent):
    like, rng = near_duplicates.Similarity(k, percent), np.random.default_rng(4)
    for limit in [x for x in like.bands(3000).tolist() if x > 20]:
        larger = rng.integers(1 << 63, size=limit + limit // 100, dtype=np.uint64)
        sets = [larger[: limit - 1], larger]  # on both sides of a band's limit
        a, b = (set(near_duplicates.signatures(np.zeros(len(s), dtype=np.int64), s, 1, like)[1].tolist()) for s in sets)
        who, what = near_duplicates.signatures(np.repeat([0, 1], [len(s) for s in sets]), np.concatenate(sets), 2, like)
        assert a & b and (a, b) == (set(what[who == 0].tolist()), set(what[who == 1].tolist()))


@pytest.mark.parametrize(("k", "percent"), [(3, 90), (5, 80)])
def test_turns_share_out_all_signatures(k, percent):
    like, rng = near_duplicates.Similarity(k, percent), np.random.default_rng(5)
    sizes = [1, 7, 40, 300, 2000]
    owner, shingles = np.repeat(np.arange(5), sizes), rng.integers(1 << 63, size=sum(sizes), dtype=np.uint64)
    whole = sorted(zip(*(x.tolist() for x in near_duplicates.signatures(owner, shingles, 5, like))))
    turns = [list(zip(*(x.tolist() for x in near_duplicates.signatures(owner, shingles, 5, like, t, 4)))) for t in range(4)]
    assert sorted(sum(turns, [])) == whole and max(map(len, turns)) < len(whole) / 3


def test_near_copies_link_across_a_band_limit_and_partitions(spark):
    words = [f"w{i}" for i in range(1105)]
    rows = [(1, " ".join(words[:1084])), (2, " ".join(words))]
    apart = spark.createDataFrame(spark.sparkContext.parallelize(rows, 2), "doc_id long, text string")
    got = near_duplicates.near_duplicates(apart, near_duplicates.Similarity(words=3, percent=90)).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in got) == [(1, 1082, 1), (2, 1103, 1)]


def test_repeats_go_where_an_earlier_document_holds_them(documents, rows):
    first, want = {}, []
    texts = sorted(((i, (t or "").encode()) for i, t, _ in rows), key=lambda x: x[0])
    for i, data in texts:
        for j in range(len(data) - 49):
            first.setdefault(data[j : j + 50], i)
    for i, data in texts:
        gone = bytearray(len(data))
        for j in range(len(data) - 49):
            if first[data[j : j + 50]] < i:
                gone[j : j + 50] = b"\1" * 50
        want.append((i, len(data), sum(gone), len([x for x in bytes(gone).split(b"\0") if x]), bytes(x for x, g in zip(data, gone) if not g)))
    got = repeated_text.remove_repeats(documents).collect()
    assert sorted((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got) == sorted(want)


def test_whole_characters_leave_valid_text(documents):
    for r in repeated_text.remove_repeats(documents, whole_characters=True).collect():
        bytes(r.kept).decode()


def test_benchmark_windows_are_all_found(spark, documents, rows):
    passages = [(str(i), " ".join(t.split()[3:40])) for i, t, _ in rows[:30:3]] + [("short", "Aa"), ("none", None), ("10", rows[1][1][:70])]
    windows = defaultdict(set)
    for item, text in passages:
        words = PLAIN.findall((text or "").translate(LOWER))
        for j in range(max(1, len(words) - 9) if words else 0):
            windows[tuple(words[j : j + 10])].add(item)
    want = []
    for i, text, _ in rows:
        words, hit, items = PLAIN.findall((text or "").translate(LOWER)), set(), set()
        for n in {len(w) for w in windows}:
            for j in range(len(words) - n + 1):
                if found := windows.get(tuple(words[j : j + n])):
                    hit |= set(range(j, j + n))
                    items |= found
        want.append((i, len(words), len(hit), sorted(items)))
    got = decontamination.contamination(documents, spark.createDataFrame(passages, "item_id string, text string")).collect()
    assert sorted((r.doc_id, r.n_words, r.n_hit, r["items"]) for r in got) == sorted(want)


def test_ids_equal_the_tokenizers_own(spark):
    rng = random.Random(5)
    # Signs that tokenizers treat in their own ways, put together at random.
    signs = ["a", "B", "é", "é", " ", "\n", "　", "\x85", "\x1c", "don't", ",", ".", "|", "<|endoftext|>", "<|start", "12", "漢字", "🙂", "\x00", "x" * 90]
    texts = [None, "", *("".join(rng.choices(signs, k=rng.randrange(150))) for _ in range(300)), " ".join(rng.choices(["same", "words", "again,"], k=5000))]
    got = bpe.encode(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), WORD_BPE).collect()
    own = bpe.load_tokenizer(WORD_BPE)
    for r in got:
        ids = own.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(r.ids, "<u4").tolist() == ids
        assert r.decoded == own.decode(ids, skip_special_tokens=False)


def test_quality_counts(documents, rows):
    def counts(text):
        words, lines, seen, repeated = SPACED.findall(text), [x for x in text.split("\n") if SPACED.search(x)], set(), 0
        for line in lines:
            repeated += line in seen
            seen.add(line)
        runs = [tuple(words[j : j + 5]) for j in range(len(words) - 4)]
        often = Counter(runs)
        inside = {j + d for j, run in enumerate(runs) if often[run] > 1 for d in range(5)}
        return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeated, len(inside)

    got = quality.judge(documents, PIECES).collect()
    assert sorted((r.doc_id, *(r[c] for c in quality.COUNTS)) for r in got) == sorted((i, *counts(t or "")) for i, t, _ in rows)
    assert all(not r.kept for r in got if r.base_failed)


def test_texts_of_small_groups_are_judged(spark):
    # Made up for the test: a few sentences, and runs of signs and random letters without sense.
    plain = "The old baker opened his shop before sunrise and sold warm bread to the people who walked past on their way to work. "
    more = "Some of them stayed for a while, talked about the weather, and bought a small cake for their children at home."
    russian = "Старый пекарь открыл свою лавку до рассвета и продавал тёплый хлеб людям, которые шли мимо на работу каждое утро."
    signs, short = " ".join(chr(0x2800 + 7 * i % 256) for i in range(60)), " ".join(chr(0x2800 + i) for i in range(11))
    rows = [(1, plain + more, "en"), (2, plain, "en"), (3, russian, "ru"), (4, "and so " + signs + " it goes on " + plain, "en"), (5, "some words here " + short, "en")]
    got = quality.judge(spark.createDataFrame(rows, SCHEMA), PIECES).collect()
    assert not any(r.base_failed for r in got)
    assert {r.doc_id: r.kept for r in got} == {1: True, 2: True, 3: True, 4: False, 5: False}


def test_bands_move_little_with_each_text(spark):
    def band(texts):
        rows = [("latin", "en", 7, 4.0 + 0.01 * (i % 5), 0.0, 0.5 + 0.01 * (i % 3)) for i in range(texts)]
        df = spark.createDataFrame(rows, "script string, tongue string, length_class int, chars_per_token double, byte_share double, token_entropy double")
        return quality._bands(df).first().bands.chars_per_token

    widths = [high - low for low, high in map(band, (1, 28, 29, 30, 31, 3000))]
    assert widths == sorted(widths, reverse=True) and widths[-1] < 0.05
    assert all(a - b < 0.02 * widths[0] for a, b in pairwise(widths[1:5]))


def test_automaton_accepts_exactly_the_runs_of_its_sequences():
    rng = random.Random(1)
    sequences = [[rng.randrange(3) for _ in range(rng.randrange(1, 14))] for _ in range(5)]
    automaton = licenses.SuffixAutomaton(sequences)
    runs = defaultdict(set)
    for n, s in enumerate(sequences):
        for i in range(len(s)):
            for j in range(i + 1, len(s) + 1):
                runs[tuple(s[i:j])].add((n, j))
    text = [rng.randrange(3) for _ in range(400)]
    found = automaton.runs(text)
    for end, length, state in found:
        run = tuple(text[end - length : end])
        assert set(automaton.ends[state]) == runs[run]
        assert end == len(text) or tuple(text[end - length : end + 1]) not in runs
    assert all(a[0] < b[0] for a, b in pairwise(found))


def test_licences_and_phrases(spark):
    text = f"x {licenses.TEMPLATES['mit']} All rights reserved, CC-BY cc by"
    got = licenses.scan(spark.createDataFrame([(1, text), (2, None), (3, "cc"), (4, "by")], "doc_id long, text string")).orderBy("doc_id").collect()
    assert {x.label for x in got[0].licences} == {"mit"} and got[0].licences[0].share == 1.0
    assert Counter(x.label for x in got[0].phrases) == {"reserved": 1, "cc-by": 2}
    assert [r.n_words for r in got[1:]] == [0, 1, 1] and not any(r.phrases or r.licences for r in got[1:])


def test_edited_licences_are_found(spark):
    rows, want = [], []
    for label in ("mit", "isc", "bsd", "apache-2.0"):
        words = licenses.TEMPLATES[label].split()
        middle = len(words) // 2
        for put_in in (["Tillsightware"], ["the"], ["Tillsightware"] * (licenses.MOST_GAP + 1)):
            rows.append((len(rows), " ".join(["Intro", *words[:middle], *put_in, *words[middle:], "outro"])))
            want.append([label] if len(put_in) == 1 else [])
    got = licenses.scan(spark.createDataFrame(rows, "doc_id long, text string")).orderBy("doc_id").collect()
    assert [[x.label for x in r.licences if not x.label.endswith("-notice")] for r in got] == want
    assert all(x.share <= 1 for r in got for x in r.licences)
    assert (got[0].licences[0].start, got[0].licences[0].stop) == (1, got[0].n_words - 1)


def test_main_text_leaves_out_furniture():
    page = """<html><head><title>T</title></head><body><nav><a href=x>Home</a></nav><div id="cookie-notice">We use cookies</div>
      <div class="wrap"><header>Site</header><article><h1>A <b>ti</b>tle</h1><div><p>One &amp;&nbsp;two.<p>Three <a href=y>link</a> and a longer text.</div></article>
      <section class="comments"><p>Great great post, thanks a lot for it!</p></section></div><aside>More</aside><footer>End</footer></body></html>"""
    assert main_text.main_text(page) == "A title One & two. Three link and a longer text."
    assert [main_text.main_text(x) for x in ("", "just text", "<p>a<br>b", "<script>x</script>")] == ["", "just text", "a b", ""]


@pytest.mark.parametrize("element", ["article", "div"])
def test_main_text_keeps_an_articles_lists_of_links(element):
    links = "<ul><li><a href=x>First source</a><li><a href=y>Second source</a></ul><table><tr><td><a href=z>Ann</a><td><a href=z>Bo</a></table>"
    text = "A long paragraph that tells the story of the article in many words, so that it is dense."
    page = f"<body><nav><a href=x>Home</a></nav><{element}><h1>Title</h1><p>{text}</p><p>{text}</p>{links}</{element}><footer>End</footer></body>"
    assert main_text.main_text(page) == f"Title {text} {text} First source Second source Ann Bo"


@pytest.mark.parametrize("part, kept", [
    ('<h2 id="social-impact">Social impact</h2>', "Social impact"),
    ('<section id="comments"><h2 id="related-work">Related work</h2></section>', "Related work"),
    ('<div class="comment-free">Quiet</div>', "Quiet"),
    ('<div data-id="ad">Data</div>', "Data"),
    ("<p>Let <math><mi>x</mi><mo>=</mo><mn>2</mn></math> hold</p>", "Let x=2 hold"),
    ('<p>one<span class="ad">Buy <span>this</span> now</span>s, two</p>', "ones, two"),
    ('<p>one <b class="ad">Buy <i class="ad">this</b></i> two</p>', "one two"),
    ('<p>one <span class="ad">never closed</p><p>two</p>', "one two"),
    ('<div class="ad">Buy</div><div id="comments">First!</div><nav>Up</nav><ul role="navigation"><li>Next</ul>', ""),
])
def test_main_text_keeps_all_of_an_article_but_its_furniture(part, kept):
    text = "Many words of plain text without any link. " * 3
    page = f'<body><div class="site-header">Shop</div><article><p>{text}</p>{part}<p>{text}</p></article><div id="page-footer">End</div></body>'
    assert main_text.main_text(page) == " ".join(f"{text} {kept} {text}".split())


def test_main_text_equals_the_text_that_pages_were_built_from():
    rng = random.Random(5)

    def words():
        return " ".join(rng.choice(["ad", "menu", "Zoë", "x", "long", "sentence", "footer"]) for _ in range(rng.randint(1, 9)))

    def block(depth):
        """Markup and the lines of text in it."""
        kind = rng.choice(["p", "h2", "ad", "line", *["div", "section", "ul"] * (depth < 4)])
        if kind == "ad":
            return f"<div class='ad'><p>{words()}</p></div>", []
        if kind in ("p", "h2", "line"):
            a, b = words(), words()
            tag = "div" if kind == "line" else kind
            return f"<{tag} id='share-menu-{depth}'>{a} <em>{b}</em><span class='ad'><span>{words()}</span></span></{tag}>", [f"{a} {b}"]
        inner = [block(depth + 1) for _ in range(rng.randint(1, 4))]
        item = "li" if kind == "ul" else "div"
        return f"<{kind}>" + "".join(f"<{item}>{m}</{item}>" for m, _ in inner) + f"</{kind}>", [x for _, t in inner for x in t]

    for _ in range(300):
        blocks = [block(0) for _ in range(6)]
        title = "A title that is long enough to be found, " * 3
        page = f"<html><body><nav>{words()}</nav><article><h1>{title}</h1>{''.join(m for m, _ in blocks)}</article><footer>{words()}</footer></body></html>"
        want = " ".join([title.strip(), *(x for _, t in blocks for x in t)])
        got = main_text.main_text(page)
        assert got == want, page


def test_main_text_leaves_out_links_beside_the_article():
    links, text = "<ul><li><a href=x>Other page</a><li><a href=y>One more</a></ul>", "Many words of plain text without any link. " * 3
    page = f"<body><div><p>{text}</p>{links}<article><p>{text}</p>{links}</article></div></body>"
    assert main_text.main_text(page).split() == f"{text} {text} Other page One more".split()


def test_shards_are_even_and_few_rows_move(spark, documents, rows):
    many = spark.range(4000).withColumnRenamed("id", "doc_id")
    shards = {n: {r.doc_id: (r.shard, r.slot) for r in sharding.assign_shards(many, ["doc_id"], n).collect()} for n in (10, 11)}
    for n, placed in shards.items():
        sizes = Counter(s for s, _ in placed.values())
        assert len(placed) == 4000 and max(sizes.values()) - min(sizes.values()) <= 1
        assert sorted(placed.values()) == [(s, i) for s in range(n) for i in range(sizes[s])]
    assert sum(shards[10][i][0] != shards[11][i][0] for i in range(4000)) < 4000 / 3
    assert sharding.assign_shards(documents, ["doc_id", "text"], 7).count() == len(rows)


def test_token_counts_equal_a_split_of_each_word_alone(spark):
    scores = {"▁": -1.0, "a": -2.0, "▁a": -2.5, "ab": -2.2, "b": -3.0, "abab": -4.0, "": -9.0}

    def alone(word):
        best = [(0.0, 0)]
        for end in range(1, len(word) + 1):
            n = len(word[end - 1].encode())
            options = [(best[end - 1][0] + n * scores[""], best[end - 1][1] + n)]
            options += [(best[s][0] + scores[word[s:end]], best[s][1] + 1) for s in range(end) if word[s:end] in scores]
            best.append(max(options, key=lambda x: x[0]))
        return best[-1][1]

    rng = random.Random(2)
    words = {"".join(rng.choices("abé", k=rng.randrange(1, 9))) for _ in range(200)}
    assert token_counts.Trie(scores).counts(words) == {w: alone("▁" + w) for w in words}
    got = token_counts.count_tokens(spark.createDataFrame([(1, None), (2, "the the")], "doc_id long, text string"), PIECES).collect()
    assert [(r.n_words, r.n_tokens) for r in sorted(got)] == [(0, 0), (2, 2)]


def test_network_gradients_match_differences():
    rng = np.random.default_rng(1)
    network = language.Network(["a", "b", "c"])
    for part in (network, *network.ways):
        for name, value in list(vars(part).items()):
            if isinstance(value, np.ndarray):
                setattr(part, name, value.astype(np.float64))
    words, length, label = rng.integers(97, 103, (24, 5)).astype(np.uint8), np.array([6, 5, 5, 3, 1]), np.array([0, 1, 2, 1, 0])
    for part, name, gradient in network.gradients(words, length, label)[1]:
        weights, at = getattr(part, name), np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        value, losses = weights[at], []
        for step in (1e-3, -1e-3):
            weights[at] = value + step
            losses.append(network.gradients(words, length, label)[0])
        weights[at] = value
        assert (losses[0] - losses[1]) / 2e-3 == pytest.approx(gradient[at], rel=0.01)


def test_languages_of_held_out_documents(spark):
    documents = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    network = language.learn(documents.where("doc_id % 4 != 2"))
    held_out = language.identify(documents.where("doc_id % 4 = 2"), network, ("doc_id", "lang"))
    assert held_out.where("lang = lang_pred").count() >= 0.98 * held_out.count()
    odd = language.identify(spark.createDataFrame([(1, None), (2, "12 -")], "doc_id long, text string"), network).collect()
    assert [(r.lang_pred, r.score) for r in odd] == [("und", 0.0)] * 2
    assert language.learn(documents.limit(0)) is None


def test_empty_tables(documents):
    none = documents.limit(0)
    for result in (
        near_duplicates.near_duplicates(none), repeated_text.remove_repeats(none), quality.judge(none, PIECES), bpe.encode(none, WORD_BPE), licenses.scan(none),
        sharding.assign_shards(none, ["doc_id"], 3), token_counts.count_tokens(none, PIECES), decontamination.contamination(documents, none.withColumnRenamed("doc_id", "item_id")).where("n_hit > 0"),
    ):
        assert result.count() == 0
