"""The document operators against plain Python versions of what they compute."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict
from urllib.parse import urlparse

import pytest
import sentencepiece
import xxhash
from pyspark.sql import functions as F

from paddock.llm import (decontamination, jobs, language, packing, paragraphs, sharding, simhash, sketches, substrings,
                         token_counts)
from paddock.llm.components import connected_components
from paddock.session import checkpoint_root

SCHEMA = "doc_id bigint, text string, lang string, source string, fingerprint int, bucket int, shard string"


def table(spark, texts, sources=("a", None, "b")):
    """Made-up documents with null values and with columns whose names the operators use too."""
    rows = [(n, text, None if n % 3 else "en", sources[n % len(sources)], 7, None, "x") for n, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def odd_texts(seed=3, n=60, words=12):
    """Made-up texts: random words, copies, near copies, nulls, empty texts and one long text."""
    rng = random.Random(seed)
    vocabulary = ["ab", "the", "Été", "of", "run", "x1", "ñu", "so", "it", "Go"][:words]
    texts = [" ".join(rng.choices(vocabulary, k=rng.choice([1, 2, 9, 40, 90]))) for _ in range(n)]
    texts += [texts[2], texts[2], texts[5] + " end", None, "", "  \n ", None, "!!", "the " * 3000, "▁ a▁b  c ", "é" * 500]
    return texts


def test_components_of_chains_stars_and_loops(spark):
    rng = random.Random(1)
    links = [(n, n + 1) for n in range(100, 140)] + [(500, n) for n in range(501, 600)] + [(7, 7), (None, 3), (9, 8), (8, 9)]
    links += [(rng.randrange(1000, 1100), rng.randrange(1000, 1100)) for _ in range(70)]
    group = {}
    for a, b in links:
        if a is None or a == b:
            continue
        both = group.get(a, {a}) | group.get(b, {b})
        group.update(dict.fromkeys(both, both))
    got = connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()
    assert sorted(map(tuple, got)) == sorted((n, min(g)) for n, g in group.items())
    assert connected_components(spark.createDataFrame([], "a bigint, b bigint")).count() == 0


def plain_fingerprint(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + 3]), 42) for i in range(max(1, len(words) - 2))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups_match_comparing_all_pairs(spark):
    texts = odd_texts(n=40)
    base = " ".join(f"w{n}" for n in range(300))
    texts += [base, base + " w1", base + " w2 w3", base.replace("w9 ", "w8 "), base.upper()]
    prints = [plain_fingerprint(t) for t in texts]
    near = list(range(len(texts)))
    for _ in texts:
        near = [min(near[j] for j in range(len(texts)) if (prints[i] ^ prints[j]).bit_count() <= 2) for i in range(len(texts))]
    got = simhash.near_duplicates(table(spark, texts)).collect()
    assert {r["doc_id"]: (r["fingerprint"] % 2**64, r["component_id"]) for r in got} == \
        {n: (prints[n], near[n]) for n in range(len(texts))}
    assert len(set(near)) < len(texts) - 5  # some texts are linked


def test_close_fingerprints_are_all_found(spark):
    rng = random.Random(5)
    values = {rng.getrandbits(64) for _ in range(40)}
    values |= {v ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(64) for v in list(values) for _ in range(6)}
    signed = [v - (v >> 63 << 64) for v in values]
    got = simhash.close_pairs(spark.createDataFrame([(v,) for v in signed], "fingerprint bigint")).collect()
    want = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) % 2**64).bit_count() <= 2}
    assert {tuple(r) for r in got} == want and len(got) == len(want)


def test_index_of_fingerprints_is_never_broadcast(spark, capsys):
    simhash.close_pairs(spark.range(100).select(F.col("id").alias("fingerprint"))).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_documents_and_their_groups_are_never_broadcast(spark, capsys):
    simhash.near_duplicates(table(spark, ["a b c d", "a b c d", "e f g", None])).explain()
    assert "Broadcast" not in capsys.readouterr().out


def plain_passages(text, items):
    words = decontamination.words_of(text)
    hit, found = set(), set()
    for name, item in items:
        own = decontamination.words_of(item)
        size = min(13, len(own))
        windows = {tuple(own[i:i + size]) for i in range(len(own) - size + 1)} if own else set()
        for i in range(len(words) - size + 1):
            if tuple(words[i:i + size]) in windows:
                hit |= set(range(i, i + size))
                found.add(str(name))
    return len(words), len(hit), sorted(found)


@pytest.mark.parametrize("block_items", [1000, 3])
def test_benchmark_passages_match_plain_search(spark, block_items):
    rng = random.Random(9)
    items = [(n, " ".join(rng.choices(["a", "b", "c"], k=rng.choice([1, 4, 7, 13, 16, 30])))) for n in range(12)]
    items = [i for i in items if len(i[1]) > 2] + [(50, None), (51, "..."), (None, "a b"), (52, "É-tude no 1"), (53, "É-tude no 1")]
    texts = [" ".join(rng.choices(["A", "b,", "c"], k=rng.choice([0, 3, 20, 80]))) for _ in range(40)]
    texts += [t[1] for t in items] + [f"x {items[3][1]} y {items[2][1]}", "étude", "é-tude no 1", "É-TUDE, no: 1!"]
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    found = decontamination.find_passages(table(spark, texts), benchmark, block_items=block_items)
    got = found.select("doc_id", "n_words", decontamination.hit_words().alias("n"), "found_items").collect()
    named = [i for i in items if i[0] is not None]
    assert {r["doc_id"]: (r["n_words"], r["n"], r["found_items"]) for r in got} == \
        {n: plain_passages(t, named) for n, t in enumerate(texts)}


def test_passages_over_the_limits_are_removed(spark):
    passage = " ".join(f"q{n}" for n in range(60))
    rest = " ".join(f"d{n}" for n in range(3000))
    texts = [f"{rest} ({passage.upper()}) end.", f"few words and {passage}", rest, None,
             f"{rest} {' '.join(passage.split()[:20])}"]
    found = decontamination.find_passages(table(spark, texts), spark.createDataFrame([(1, passage)], "item_id int, text string"))
    kept = {r["doc_id"]: r["text"] for r in decontamination.remove_passages(found).collect()}
    assert kept == {0: f"{rest} () end.", 2: rest, 3: None, 4: texts[4]}


def test_packing_keeps_every_byte_and_no_conflicts(spark):
    texts = [t for t in odd_texts(n=300) if t != "é" * 500]
    docs = table(spark, texts)
    rows = packing.pack(docs, F.octet_length("text"), cluster=F.xxhash64("text"), capacity=400, group_rows=150).collect()
    pieces, bins = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r["doc_id"]].append((r["start"], r["length"]))
        if r["sequence"] is not None:
            bins[r["sequence"]].append((r["offset"], r["length"], r["doc_id"]))
    assert set(pieces) == set(range(len(texts)))
    for n, parts in pieces.items():
        at = 0
        for start, length in sorted(parts):
            assert start == at
            at += length
        assert at == len((texts[n] or "").encode())
    for held in bins.values():
        held.sort()
        assert all(a[0] + a[1] == b[0] for a, b in zip(held, held[1:])) and held[-1][0] + held[-1][1] <= 400
        sources = [s for *_, n in held if (s := ("a", None, "b")[n % 3])]
        assert len(set(sources)) == len(sources) and len({texts[n] for *_, n in held}) == len(held)
    assert packing.pack(docs.limit(0), F.octet_length("text")).count() == 0


def test_near_copies_are_packed_apart(spark, scratch):
    rng = random.Random(4)
    rows = []
    for n in range(30):
        words = [f"w{rng.randrange(10**6)}" for _ in range(80)]
        rows += [(2 * n, " ".join(words), "en", f"a{n}", 0), (2 * n + 1, "\n".join([*words[:-1], "end"]), "en", f"b{n}", 0)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long") \
        .write.parquet(f"{scratch}/documents.parquet")
    held = {r["doc_id"]: r["sequence"] for r in jobs.pack_documents(spark, scratch).collect()}
    assert len(held) == 60 and all(held[2 * n] != held[2 * n + 1] for n in range(30))


def test_best_fit_takes_the_tightest_compatible_bin():
    lengths, sources = [7, 6, 3, 3, 4], [0, 1, 0, 2, 3]
    placed = packing.best_fit(lengths, sources, [0, 1, 2, 3, 4], 10)
    # 4 goes behind 6; the first 3 shares its source with 7, so it opens a bin; the other goes behind 7.
    assert [name for name, _ in placed] == [0, 1, 2, 0, 1]


def plain_repeats(texts, length):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i:i + length] for d in data for i in range(len(d) - length + 1))
    found = []
    for d in data:
        gone = set()
        for i in range(len(d) - length + 1):
            if seen[d[i:i + length]] > 1:
                gone |= set(range(i, i + length))
        found.append(bytes(b for i, b in enumerate(d) if i not in gone))
    return found


def test_repeated_passages_match_plain_search(spark):
    rng = random.Random(2)
    shared = ["".join(rng.choices("abcdé ", k=k)) for k in (390, 405, 420, 700)]
    texts = odd_texts(n=10, words=10)
    for _ in range(30):
        parts = ["".join(rng.choices("abcdé ", k=rng.choice([3, 150, 500]))) for _ in range(3)]
        long = rng.choice(shared)
        texts.append(parts[0] + long[rng.choice([0, 0, 5]):] + parts[1] + rng.choice(shared) + parts[2])
    texts += [texts[-1], "ab" * 500, shared[1], shared[3][10:500] + "q" + shared[3][500:]]
    got = substrings.remove_repeats(table(spark, texts)).collect()
    want = plain_repeats(texts, 400)
    assert {r["doc_id"]: bytes(r["kept"]) for r in got} == dict(enumerate(want)) and len(got) == len(texts)
    assert all(sum(s["end"] - s["first"] for s in r["spans"]) == r["n_bytes"] - len(r["kept"]) for r in got)
    assert substrings.remove_repeats(table(spark, texts[:3]).limit(0)).count() == 0


def test_one_occurrence_of_a_repeated_passage_can_stay(spark):
    rng = random.Random(6)
    def words(n):
        return " ".join("".join(rng.choices("abcdefg", k=4)) for _ in range(n))
    shared, short, other = words(60), words(45), words(70)
    texts = [f"{words(9)} {shared} {words(5)}", f"{words(30)} {short}", f"{short} {words(80)} {other}", f"{words(3)} {shared}",
             f"{other} {shared}", shared]
    got = substrings.remove_repeats(table(spark, texts), length=200, as_text=True, keep_first=True, min_words=50)
    kept = {r["doc_id"]: r["kept"] for r in got.collect()}
    assert [kept[n] for n in range(3)] == texts[:3]
    # The space before a repeat can belong to it.
    assert [kept[3].strip(), kept[4].strip(), kept[5].strip()] == [texts[3][:14], "", ""]


def test_language_of_numeric_signs_and_tokens_of_empty_tasks(spark):
    model = language.LanguageModel({"en": b"the of and", "de": b"der die das"})
    assert model.predict("½ ² 12 _")[0] == language.UNKNOWN and model.predict("½ x")[0] != language.UNKNOWN
    piece = token_counts.load_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    docs = spark.createDataFrame([(1, None), (2, None)], "doc_id bigint, text string")
    assert {tuple(r) for r in token_counts.count_tokens(docs, piece).collect()} == {(1, 0, 0), (2, 0, 0)}
    assert token_counts.count_tokens(docs.limit(0), piece).count() == 0


def test_token_counts_match_the_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    processor = sentencepiece.SentencePieceProcessor(model_file=path)
    texts = odd_texts() + ["<s> a</s> <unk>", " lead", "trail  ", " ", "  ", "a\n\n  b\t c", "▁", "日本 語 🙂🙂", "a b", "x\x00y",
                           "\r\n a  \n", "ﬁ ① é"]
    rows = token_counts.count_tokens(table(spark, texts), token_counts.load_model(path), common=5).collect()
    assert {r["doc_id"]: (r["n_bytes"], r["n_tokens"]) for r in rows} == \
        {n: (len((t or "").encode()), len(processor.encode(t or ""))) for n, t in enumerate(texts)}
    assert len(rows) == len(texts)


def test_shards_stay_even_over_several_levels_of_blocks(spark):
    sizes = [1 + n * n % 97 for n in range(400)]
    texts = [f"{n:04d}" + "x" * size for n, size in enumerate(sizes)]
    # Blocks of 8 groups, combined two at a time: six levels.
    rows = sharding.shard_by_bytes(table(spark, texts), shards=4, block_groups=8).collect()
    assert sorted(r["text"] for r in rows) == texts
    totals = [sum(r["size"] for r in rows if r["shard"] == shard) for shard in range(4)]
    # Differencing never spreads shards further than the largest group.
    assert max(totals) - min(totals) <= max(r["size"] for r in rows)


def test_shards_are_even_whole_and_numbered(spark):
    texts = odd_texts(n=400)
    texts[-3] = None
    rows = sharding.shard_by_bytes(table(spark, texts), shards=4, block_groups=50).collect()
    assert Counter(r["doc_id"] for r in rows) == Counter(range(len(texts)))
    homes, slots, sizes = defaultdict(set), defaultdict(list), Counter()
    for r in rows:
        assert r["text"] == texts[r["doc_id"]] and r["size"] == len((r["text"] or "").encode()) + 1
        homes[r["text"]].add(r["shard"])
        slots[r["shard"]].append(r["slot"])
        sizes[r["shard"]] += r["size"]
    assert all(len(h) == 1 for h in homes.values())
    assert set(slots) == set(range(4)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(sizes.values()) - min(sizes.values()) <= 3
    assert sharding.shard_by_bytes(table(spark, texts).limit(0)).count() == 0


def test_differencing_balances_better_than_a_greedy_deal():
    # A textbook case: greedy gives 16 and 14, differencing 16 and 14 or better.
    found = sharding.difference([[s] for s in (8, 7, 6, 5, 4)], 2)
    sums = Counter()
    for (shard,), size in zip(found, (8, 7, 6, 5, 4)):
        sums[shard] += size
    assert sorted(sums.values()) == [14, 16]


def test_next_document_and_edited_text(spark):
    ids = [*range(0, 50), *range(5000, 5040), 10**12, None]
    rng = random.Random(4)
    rows = [(n, None if n == 7 else f"é{n}" * (5 if n == 9 else 40)) for n in ids]
    rng.shuffle(rows)
    got = sketches.with_next(spark.createDataFrame(rows, "id bigint, text string"), "id", ["text"], range_rows=9)
    texts, known = dict(rows), [n for n in ids if n is not None]
    want = {n: texts[m] for n, m in zip(known, known[1:] + known[:1])} | {None: None}
    assert {r["id"]: r["next_text"] for r in got.collect()} == want and got.count() == len(rows)
    edited = spark.createDataFrame([("abcdéfghi", "XÜ"), ("abc", "X"), (None, "X"), ("abcdefgh", None)], "a string, b string")
    assert [r[0] for r in edited.select(sketches.edited_by_next(F.col("a"), F.col("b"))).collect()] == \
        ["abcdéfgXÜ", "abc", "", "abcdef"]


def test_sketches_estimate_containment(spark):
    words = [f"w{n}" for n in range(2000)]
    texts = [" ".join(words), " ".join(words[:500]), " ".join(words[250:750]), " ".join(f"v{n}" for n in range(400)),
             "One", "one!", "two", "", None, "..."]
    found = [r[0] for r in table(spark, texts).orderBy("doc_id").select(sketches.sketch(F.col("text"))).collect()]
    assert found[4] == found[5] != found[6] and len(found[4]) == 1 and found[7] == found[8] == found[9] == []
    pairs = spark.createDataFrame([(found[a], found[b]) for a, b in ((0, 1), (1, 2), (0, 3), (7, 8), (0, 7))],
                                  "a array<string>, b array<string>")
    near = [r[0] for r in pairs.select(sketches.likeness(F.col("a"), F.col("b"))).collect()]
    assert near[0] == 1 and abs(near[1] - 0.5) < 0.15 and near[2:] == [0, 1, 0]
    merged = " ".join(words[:504]), " ".join(words[500:])
    parts = [set(r[0]) for r in table(spark, merged).select(sketches.sketch(F.col("text"))).collect()]
    assert parts[0] | parts[1] >= set(found[0]) and len((parts[0] | parts[1]) - set(found[0])) <= 2


def test_repeated_paragraphs_match_comparing_all_pairs(spark):
    rng = random.Random(6)
    vocabulary = [f"t{n}" for n in range(500)]
    base = [rng.choices(vocabulary, k=rng.choice([22, 60, 120])) for _ in range(12)]
    texts, kept = [None, "", "short line\n" * 3], []
    for _ in range(60):
        lines = []
        for words in rng.sample(base, 2):
            words = list(words)
            if rng.random() < 0.6:
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
            lines.append(" ".join(words))
        texts.append("\n".join([" ".join(rng.choices(vocabulary, k=30)), *lines, "short line"]))
    for n, text in enumerate(texts):
        for k, line in enumerate((text or "").split("\n")):
            words = line.split()
            if len(words) >= 20:
                kept.append(((n, k), {tuple(words[i:i + 5]) for i in range(len(words) - 4)}))
            elif words:
                kept.append(((n, k), {tuple(words)}))
    group = {place: {place} for place, _ in kept}
    for i, (a, one) in enumerate(kept):
        for b, other in kept[:i]:
            if len(one & other) >= 0.8 * len(one | other) and group[a] is not group[b]:
                both = group[a] | group[b]
                group.update(dict.fromkeys(both, both))
    want = {place: place != min(g) for place, g in group.items() if len(g) > 1}
    rows = paragraphs.repeated_paragraphs(table(spark, texts), bands=40, rows=3).collect()
    assert {(r["doc_id"], r["paragraph"]): r["removed"] for r in rows} == want and len(rows) == len(want)
    assert all(texts[r["doc_id"]][r["first"]:r["end"]] == texts[r["doc_id"]].split("\n")[r["paragraph"]] for r in rows)


def test_buckets_with_the_same_paragraphs_are_compared_once(spark):
    members = spark.createDataFrame([(b, k) for b, keys in enumerate(([1, 2], [1, 2], [2, 3], [1, 2])) for k in keys], "bucket bigint, key bigint")
    sets = spark.createDataFrame([(1, [5, 6, 7]), (2, [5, 6, 7, 8]), (3, [5, 6, 7, 8, 9])], "key bigint, shingles array<bigint>")
    links = paragraphs.similar_links(members, sets, 0.7).collect()
    assert sorted(sorted(link) for link in links) == [[1, 2], [2, 3]]


def test_the_table_of_all_anchors_is_removed(spark):
    folder = urlparse(checkpoint_root(spark)).path
    before = set(os.listdir(folder))
    rows = paragraphs.repeated_passages(table(spark, [" ".join(f"w{n}" for n in range(30))] * 2))
    made = set(os.listdir(folder)) - before
    assert rows.count() and made and not any(name.startswith("anchored-passages") for name in made)


def test_short_paragraphs_repeat_word_for_word(spark):
    texts = ["All rights reserved.\nfirst", "second\n\nall  rights reserved.", "all rights\n \nthird", "x\nx", None]
    rows = paragraphs.repeated_paragraphs(table(spark, texts)).collect()
    assert {(r["doc_id"], r["paragraph"], r["removed"]) for r in rows} == \
        {(0, 0, False), (1, 2, True), (3, 0, False), (3, 1, True)}
    assert len(rows) == 4 and len({r["cluster"] for r in rows}) == 2


def test_passages_repeat_across_line_ends(spark):
    rng = random.Random(8)
    fresh = lambda n: [f"é{rng.getrandbits(40)}" for _ in range(n)]
    shared = [fresh(39) for _ in range(20)]
    texts = [None, "", "- " * 90]
    for words in shared * 2:
        parts = [fresh(rng.randrange(50)), words, fresh(rng.randrange(50))]
        texts.append("".join(w + rng.choice([" ", "  ", "\n"]) for part in parts for w in part))
    rows = paragraphs.repeated_passages(table(spark, texts)).collect()
    found = defaultdict(set)
    for r in rows:
        text = texts[r["doc_id"]]
        assert r["paragraph"] == text[:r["first"]].count("\n")
        found[r["cluster"]].add((r["doc_id"], tuple(text[r["first"]:r["end"]].split()), r["removed"]))
    assert all(len({words for _, words, _ in group}) == 1 for group in found.values())
    assert {(d, gone) for group in found.values() for d, words, gone in group if words[0] != "-"} == \
        {(d, d >= 23) for d in range(3, 43)}
    assert sorted(r["first"] for r in rows if r["doc_id"] == 2) == [0, 40, 80, 120]


def test_every_repeated_run_of_words_is_in_a_passage(spark):
    rng = random.Random(12)
    fresh = lambda n: [f"w{rng.getrandbits(40)}" for _ in range(n)]
    shared = [fresh(n) for n in (20, 21, 25, 30, 38, 60, 19)]
    texts = [fresh(rng.randrange(12)) + rng.choice(shared)[rng.choice([0, 0, 3]):] + fresh(rng.randrange(4))
             + rng.choice(shared) + fresh(rng.randrange(12)) for _ in range(60)]
    texts += [texts[0], shared[0], shared[5], list("abcde") * 9]
    found = defaultdict(list)
    for r in paragraphs.repeated_passages(table(spark, [" ".join(t) for t in texts])).collect():
        text = " ".join(texts[r["doc_id"]])
        first = len(text[:r["first"]].split())
        found[r["doc_id"]].append((first, first + len(text[r["first"]:r["end"]].split()), r["cluster"]))
    places = defaultdict(list)
    for n, words in enumerate(texts[:-1]):
        for k in range(len(words) - 19):
            places[tuple(words[k:k + 20])].append((n, k))
    repeated = [at for at in places.values() if len(at) > 1]
    assert len(repeated) > 100
    for at in repeated:
        clusters = [{c for first, end, c in found[n] if first <= k and k + 20 <= end} for n, k in at]
        assert set.intersection(*clusters)
    # Nothing else is reported: the words of every passage stand in another one of its cluster.
    members = defaultdict(list)
    for n, parts in found.items():
        for first, end, cluster in parts:
            members[cluster].append(tuple(texts[n][first:end]))
    assert all(len(m) > 1 and len(set(m)) == 1 and len(m[0]) >= 20 for m in members.values())


def test_languages_are_told_apart_on_held_out_documents(spark):
    folder = os.environ["TEST_DATA_DIR"]
    docs = spark.read.parquet(f"{folder}/sf0.01/documents.parquet")
    fold = F.crc32(F.col("doc_id").cast("string")) % 5
    known = language.learn_dictionaries(docs.where(fold != 0))
    rows = language.identify_language(docs.where(fold == 0), known).collect()
    sure = [r for r in rows if not r["lang_rejected"]]
    assert sum(r["lang_pred"] == r["lang"] for r in rows) >= 0.95 * len(rows)
    assert len(sure) >= 0.95 * len(rows) and sum(r["lang_pred"] == r["lang"] for r in sure) >= 0.98 * len(sure)
    odd = language.identify_language(table(spark, [None, "", "12 !?", "The and of the"]), known).orderBy("doc_id").collect()
    assert [r["lang_pred"] for r in odd[:3]] == ["und"] * 3 and all(r["lang_rejected"] for r in odd[:3])
    assert language.learn_dictionaries(docs.limit(0)) == {}
    assert hashlib.sha256(b"".join(known.values())).digest() == \
        hashlib.sha256(b"".join(language.learn_dictionaries(docs.where(fold != 0)).values())).digest()
