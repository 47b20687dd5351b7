"""The text operators on small rows, against plain versions of the same rules."""

import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tarmac.llm import fertility, jaccard_join, packing, pii, sharding, token_counts, toxicity, vector_search, word_table
from tarmac.llm.chunks import special_strings, split, tokenizer_file

# Made-up texts: odd white space, special strings, other scripts, repeats, nulls.
TEXTS = [
    "The quick brown fox, it's here.  Two  spaces \n and a line\n\n", None, "", " ", "a", "word " * 3000, "x" * 5000,
    "end<|endoftext|> of <|endoftext|>  text \n<|endoftext|>", "Ünïcode ﬁne 東京 は 12345   \x1c tab\tand\x0bmore", "<|ENDOFTEXT|> shout",
    "one two three four five six seven eight nine ten", "one two three four five six seven eight nine ten", "E=mc² €5 – ok… 👩‍👩‍👧",
]
SCHEMA = "doc_id long, text string, score string, size int"


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i if i != 4 else None, t, "kept aside", 7) for i, t in enumerate(TEXTS)] + [(2, "another text with a repeated id", "", None)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def _texts(docs):
    return [(r.doc_id, r.text or "") for r in docs.collect()]


def _library_ids(name, texts):
    return [e.ids for e in Tokenizer.from_file(tokenizer_file(name)).encode_batch(texts, add_special_tokens=False)]


def test_token_counts_equal_the_library(docs, empty):
    path = tokenizer_file("byte_bpe_50k.json")
    rows = _texts(docs)
    expected = [(i, len(t.encode()), len(ids), len(ids) > 1024) for (i, t), ids in zip(rows, _library_ids("byte_bpe_50k.json", [t for _, t in rows]))]
    assert _rows(token_counts.count_tokens(docs, path, keep=["doc_id"])) == sorted(expected, key=repr)
    assert token_counts.count_tokens(empty, path).count() == 0


def test_token_counts_of_odd_texts_equal_the_library():
    path = tokenizer_file("byte_bpe_50k.json")
    rng = np.random.default_rng(7)
    # Made-up texts, mostly noise: contractions, control characters, white space of all kinds, other scripts, special strings.
    parts = ["a", "Word", "naïve", "'s", "'ll", "'", "12", "²", "_", "...", " ", " ", "\n", "\t", "\0", "\x1c", "\x85", "\xa0", "\xad", "ª", "ɏ", "ɐ", "東京", "мир", "é", "<|endoftext|>", "<|"]
    texts = ["\0", " \0", "a \0b", None, ""] + ["".join(rng.choice(parts, n)) for n in rng.integers(1, 12, 3000)]
    counts = token_counts.Counts(path, token_counts.whole_tokens(path))
    filled = pa.array([t or "" for t in texts])
    codes, starts, chunks = split(filled, True, special_strings(path))
    tokens = counts(chunks)[codes]
    found = [int(tokens[a:b].sum()) for a, b in zip(starts, starts[1:])]
    assert found == [len(ids) for ids in _library_ids("byte_bpe_50k.json", filled.to_pylist())]


def test_a_rare_word_is_merged_once_whatever_stands_beside_it():
    path = tokenizer_file("byte_bpe_50k.json")
    counts, merged = token_counts.Counts(path, token_counts.whole_tokens(path)), []
    merge = counts.merged
    counts.merged = lambda words: merged.extend(words) or merge(words)
    assert [counts([c]).tolist() for c in (" sttible", " sttible,", " sttible.\n", " the")] == [[3], [4], [5], [1]]
    assert merged == [" sttible"]


def test_word_table_round_trip(docs, empty):
    path = tokenizer_file("byte_bpe_50k.json")
    rows = _texts(docs)
    expected = [(i, np.array(ids, "<u4").tobytes(), t) for (i, t), ids in zip(rows, _library_ids("byte_bpe_50k.json", [t for _, t in rows]))]
    got = word_table.decode(word_table.encode(docs, path), path).select("doc_id", "ids", "text")
    assert sorted(((r.doc_id, bytes(r.ids), r.text) for r in got.collect()), key=repr) == sorted(expected, key=repr)
    assert word_table.encode(empty, path).count() == 0


def test_packing_places_every_token_once(docs, empty):
    path, capacity = tokenizer_file("word_bpe_49k.json"), 64
    rows = _texts(docs)
    expected = []
    for (i, _), ids in zip(rows, _library_ids("word_bpe_49k.json", [t for _, t in rows])):
        ids = [*ids, 0]
        for piece, start in enumerate(range(0, len(ids), capacity)):
            part = ids[start:start + capacity]
            expected.append((i, piece, start, len(part), zlib.crc32(np.array(part, "<u4").tobytes())))
    packed = packing.pack_documents(docs, path, capacity).collect()
    assert sorted((tuple(r)[:5] for r in packed), key=repr) == sorted(expected, key=repr)
    sequences = defaultdict(list)
    for r in packed:
        sequences[r.sequence_id].append((r.offset, r.length))
    for parts in sequences.values():
        parts.sort()
        assert [a for a, _ in parts] == [sum(n for _, n in parts[:k]) for k in range(len(parts))]
        assert sum(n for _, n in parts) <= capacity
    assert packing.pack_documents(empty, path).count() == 0


def _fewest(items, capacity):
    """The least number of sequences, by trying every placement."""
    best = [len(items)]

    def place(rest, rooms):
        if len(rooms) >= best[0]:
            return
        if not rest:
            best[0] = len(rooms)
            return
        for i in {r: i for i, r in enumerate(rooms)}.values():
            if rooms[i] >= rest[0]:
                place(rest[1:], [*rooms[:i], rooms[i] - rest[0], *rooms[i + 1:]])
        place(rest[1:], [*rooms, capacity - rest[0]])

    place(sorted(items, reverse=True), [])
    return best[0]


def test_packing_plan_is_near_the_fewest_sequences():
    rng = np.random.default_rng(7)
    over = 0
    for _ in range(150):
        items = rng.integers(1, 21, rng.integers(1, 10)).tolist()
        plan = packing.Plan(Counter(items), 20)
        placed = Counter()
        for length, first, _, count, _ in plan.runs:
            placed[length] += count
        assert placed == Counter(items)
        over += plan.sequences - _fewest(items, 20)
    assert 0 <= over <= 3


def test_shards_are_contiguous_and_even(docs, empty):
    rows = sharding.shard(docs, 3).collect()
    assert Counter(r.doc_id for r in rows) == Counter(i for i, _ in _texts(docs))
    by = defaultdict(list)
    for r in rows:
        by[r.shard].append(r)
    target = sum(r.size for r in rows) / 3
    for part in by.values():
        assert sorted(r.slot for r in part) == list(range(len(part)))
        assert abs(sum(r.size for r in part) - target) <= max(r.size for r in rows)
    ordered = [r.doc_id for s in sorted(by) for r in sorted(by[s], key=lambda r: r.slot)]
    assert ordered == sorted(ordered, key=lambda i: (i is not None, i or 0))
    assert sharding.shard(empty, 3).count() == 0


def test_quality_measures(docs, empty, spark):
    model = tokenizer_file("piece_bpe_32k.model")
    run = "a b c d e f g h "
    extra = spark.createDataFrame([(90, run * 2 + "z\nsame line\n\nsame line #$"), (91, run + "x " + run[2:])], "doc_id long, text string")
    got = {r.doc_id: r for r in fertility.measure(extra, model).collect()}
    assert (got[90].n_words, got[90].n_symbols, got[90].n_dup_lines, got[90].n_repeat_words) == (22, 2, 0, 16)
    assert got[91].n_repeat_words == 0
    judged = fertility.apply_rules(docs.withColumn("lang", F.lit(None).cast("string")), model, keep=["doc_id", "lang"]).collect()
    assert len(judged) == len(TEXTS) + 1
    assert all(r.base_failed and not r.kept for r in judged if r.n_words < 20)
    assert fertility.apply_rules(empty.withColumn("lang", F.lit("en")), model).count() == 0


def test_limits_reach_rare_lengths_languages_and_hot_junk(spark):
    # Made-up measures: (id, language, tokens, characters per token); good documents have about 4, bad ones 2.
    rows = [(i, "en", 300, 4 + i % 10 / 100) for i in range(100)] + [(100 + i, "en", 300, 2.0) for i in range(40)]
    rows += [(200, "en", 40_000, 2.0), (201, "en", 40_000, 4.0), (202, "xx", 300, 2.0), (203, "xx", 300, 4.0), (204, None, 9_000, 2.0)]
    frame = spark.createDataFrame(
        [(i, lang, 100, 0, float(n * c), c, 0.0, 6.0, "LATIN") for i, lang, n, c in rows],
        "doc_id long, lang string, n_words long, n_repeat_words long, word_chars double, chars_per_token double, byte_share double, token_entropy double, __script string",
    )
    kept = {r.doc_id for r in fertility.judge(frame).collect() if r.kept}
    assert kept == {i for i, _, _, c in rows if c >= 4}


def test_toxicity_learns_disguised_words(spark, empty):
    # Invented words: "grobnak" marks the toxic documents.
    clean = [(i, f"calm text number {i} about gardens and rivers and quiet trees", 0) for i in range(200)]
    toxic = [(1000 + i, f"you grobnak person {i} what a grobnak you are", 1) for i in range(40)]
    frame = spark.createDataFrame([*clean, *toxic], "doc_id long, text string, toxic int")
    lexicon = toxicity.learn(frame.drop("toxic"), frame.select("doc_id", "toxic"))
    asked = spark.createDataFrame([(1, "such a gr0bnаk, really a GROBNAK"), (2, "rivers and trees"), (3, None), (4, "")], "doc_id long, text string")
    assert {r.doc_id: r.predicted for r in toxicity.score(asked, lexicon).collect()} == {1: 1, 2: 0, 3: 0, 4: 0}
    nothing = toxicity.learn(empty, frame.select("doc_id", "toxic"))
    assert nothing.entries == () and {r.predicted for r in toxicity.score(asked, nothing).collect()} == {0}


def test_labels_without_a_common_word_call_nothing_toxic(spark):
    # Invented words: no two documents share one, so neither kind has a mark.
    frame = spark.createDataFrame([(i, f"qa{i:03d}x zu{i:03d}y", i % 2) for i in range(60)], "doc_id long, text string, toxic int")
    lexicon = toxicity.learn(frame.drop("toxic"), frame.select("doc_id", "toxic"))
    assert lexicon.entries == ()
    assert {r.predicted for r in toxicity.score(frame, lexicon).collect()} == {0}


def _plain_personal_data(text):
    """The patterns as they are stated, without regard to cost."""
    def luhn(digits):
        return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0

    def digits(m):
        return re.sub("[^0-9]", "", m)

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(digits(m)) <= 19 and luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    }
    return [(kind, *m.span()) for kind, (pattern, good) in rules.items() for m in re.finditer(pattern, text) if good(m[0])]


def test_patterns_equal_their_plain_form():
    rng = np.random.default_rng(11)
    parts = ["@", ".", "-", " ", "+", "a", "b.c", "7", "10", "255", "256", "4111 1111 1111 1111", "x@y.z", "+44 (20) 7946-0958", "1.2.3.4", "\n", "é"]
    for _ in range(4000):
        text = "".join(rng.choice(parts, rng.integers(0, 14)))
        assert sorted(pii.pattern_spans(text)) == sorted(_plain_personal_data(text)), text


def test_plain_words_in_addresses_stay(spark):
    # Made-up addresses.
    text = "Write to support@example.com or smith.jones@example.com. Our support team will help; support is free, says smith.jones."
    frame = spark.createDataFrame([(1, text)], "doc_id long, text string")
    assert pii.find(frame, redact=True).first().text == "Write to <email> or <email>. Our support team will help; support is free, says <email>."


def test_personal_data_patterns_and_repeats(spark, empty):
    # Made-up addresses and numbers.
    text = "Call +1 (988) 555-2485 or mail bosbt.42@mail8.example.com. Host 10.0.0.1, not 10.0.0.999.\nCard 4111 1111 1111 1111. Later: 555-2485, ask bosbt.42"
    frame = spark.createDataFrame([(1, text), (2, None), (3, "nothing 2024-01-05 here")], "doc_id long, text string")
    rows = {r.doc_id: r for r in pii.find(frame).collect()}
    assert (rows[1].n_email, rows[1].n_ip, rows[1].n_card, rows[1].n_phone) == (1, 1, 1, 1)
    found = {(k, text[int(a):int(b)]) for k, a, b in (s.split(":") for s in rows[1].spans.split(","))}
    assert {("phone", "555-2485"), ("email", "bosbt.42")} <= found
    assert rows[2].spans == rows[3].spans == "" and rows[2].base_sha256 == hashlib.sha256(b"").hexdigest()
    hidden = {r.doc_id: r.text for r in pii.find(frame, redact=True).collect()}
    assert "555-2485" not in hidden[1] and "@" not in hidden[1] and hidden[2] is None and hidden[3] == "nothing 2024-01-05 here"
    assert pii.find(empty).count() == 0


def test_repeats_are_found_in_long_contact_lists():
    # Made-up numbers.
    numbers = [f"+44 20 7946 {i:04d}" for i in range(60)]
    text = "\n".join(numbers) + "\nagain: " + " or ".join("0" + n[4:].replace(" ", "") for n in numbers)
    found = pii.field_spans(text, pii.pattern_spans(text), {})
    assert {text[a:b] for _, a, b in found} == {"0" + n[4:].replace(" ", "") for n in numbers}


def test_numbers_repeated_in_groups():
    # Made-up numbers; the year and the room are no part of them.
    repeats = ["020 7946 0958", "(020) 7946-0958", "20 7946 0958", "7946 0958"]
    text = "Call +44 20 7946 0958. " + " ".join(f"In 2024 call {r} now, room 12." for r in repeats * 5)
    found = pii.field_spans(text, pii.pattern_spans(text), {})
    assert [text[a:b].strip("()") for _, a, b in found] == [r.strip("()") if r[0] != "(" else r[1:] for r in repeats * 5]


def test_long_order_numbers_are_no_phone_numbers(spark):
    # Made-up addresses, numbers and orders.
    texts = [f"ask a.b@mail.example.com about a{i:07d}/{'b/' * (i % 3)}b" for i in range(90)]
    potentials = pii.learn_potentials(spark.createDataFrame([(t,) for t in texts], "text string"))
    text = "Call +44 20 7946 0958 about the order ab79460958/x"
    assert pii.field_spans(text, pii.pattern_spans(text), potentials) == []


def _groups(rows, percent, size):
    words = [re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()) for _, t in rows]
    sets = [{tuple(w[k:k + size]) for k in range(len(w) - size + 1)} or ({tuple(w)} if w else set()) for w in words]
    root = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and root[a] != root[b]:
                root = [root[b] if r == root[a] else r for r in root]
    least = {r: min(rows[i][0] for i in range(len(rows)) if root[i] == r) for r in set(root)}
    return sorted((rows[i][0], len(sets[i]), least[root[i]]) for i in range(len(rows)))


@pytest.mark.parametrize(("percent", "size"), [(90, 3), (80, 5)])
def test_near_duplicates_equal_brute_force(spark, empty, monkeypatch, percent, size):
    monkeypatch.setattr(jaccard_join, "_BLOCK_SETS", 7)  # so that blocks are split
    rng = np.random.default_rng(3)
    rows = [(1000, None), (1001, ""), (1002, "two words"), (1003, "Two  words")]
    for family in range(12):
        base = rng.integers(0, 500, rng.integers(10, 160)).tolist()
        for copy in range(8):
            text = base.copy()
            for _ in range(rng.integers(0, 1 + len(base) // 25)):
                text[rng.integers(len(text))] = int(rng.integers(0, 500))
            rows.append((family * 20 + copy, " ".join(f"w{x}" for x in text)))
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    got = jaccard_join.near_duplicates(frame, percent, size).select("doc_id", "n_shingles", "component_id")
    expected = _groups(rows, percent, size)
    assert _rows(got) == sorted(expected, key=repr)
    kept = jaccard_join.one_of_each(frame, percent, size)
    assert sorted(r.doc_id for r in kept.collect()) == sorted({c for _, _, c in expected})
    assert jaccard_join.near_duplicates(empty).count() == 0


def test_near_duplicates_with_repeated_and_missing_ids(spark):
    long, other = " ".join(f"w{i}" for i in range(60)), " ".join(f"v{i}" for i in range(60))
    rows = [(None, long), (None, long), (None, long + " end"), (5, long + " last"), (7, other), (7, other), (7, other + " end"), (3, None), (3, None)]
    got = jaccard_join.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).select("doc_id", "n_shingles", "component_id")
    assert _rows(got) == sorted([(None, 58, 5), (None, 58, 5), (None, 59, 5), (5, 59, 5), (7, 58, 7), (7, 58, 7), (7, 59, 7), (3, 0, 3), (3, 0, 3)], key=repr)


def test_vector_search_equals_brute_force(spark):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(400, 6)).round(2)
    vectors[50:90] = vectors[0]  # ties
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    rows += [(900, None), (950, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (1000, [float("nan")] * 6)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    whole = np.floor(256 * vectors).astype(int)
    expected = []
    for q in range(0, 400, 50):
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(400), -scores)) if i != q][:5]
        expected += [(q, k + 1, int(i), int(scores[i])) for k, i in enumerate(best)]
    assert _rows(vector_search.search(frame, F.col("vec_id") % 50 == 0)) == sorted(expected, key=repr)
    few = frame.where("vec_id < 3")
    assert vector_search.search(few, F.col("vec_id") == 0).count() == 2
    assert vector_search.search(frame.where("false"), F.col("vec_id") == 0).count() == 0


def test_vector_search_compares_queries_with_few_rings(spark, monkeypatch):
    rng = np.random.default_rng(7)
    centres = rng.normal(size=(12, 8))
    vectors = (centres / np.linalg.norm(centres, axis=1)[:, None])[np.arange(1200) % 12] + rng.normal(scale=0.01, size=(1200, 8))
    frame = spark.createDataFrame([(i, [float(x) for x in v]) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    compared, best = spark.sparkContext.accumulator(0), vector_search._best

    def counting(k, width):
        run = best(k, width)

        def counted(queries, others):
            compared.add(queries.num_rows * others.num_rows)
            return run(queries, others)

        return counted

    monkeypatch.setattr(vector_search, "_best", counting)
    monkeypatch.setattr(vector_search, "_BLOCK", 16)  # many blocks of queries and vectors
    whole = np.floor(256 * vectors).astype(int)
    expected = []
    for q in range(0, 1200, 10):
        scores = whole @ whole[q]
        top = [i for i in np.lexsort((np.arange(1200), -scores)) if i != q][:5]
        expected += [(q, k + 1, int(i), int(scores[i])) for k, i in enumerate(top)]
    assert _rows(vector_search.search(frame, F.col("vec_id") % 10 == 0)) == sorted(expected, key=repr)
    assert 0 < compared.value < 120 * 1200 / 2
