"""Document operators on small invented tables, against brute force, round trips and held-out labels."""

import base64
import collections
import hashlib
import io
import os
import random
import re

import numpy as np
import pytest
import xxhash

from cratewise.llm import exact_dedup, language, mixing, passages, quality, sharding, simhash, tokens, toxicity, warc
from cratewise.llm.components import connected_components

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, hash string, size long"


def _prose(rng, n, letters="abcdefgh"):
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Invented texts: copies, near copies, nulls, empty, blank, symbols, repeats and one very long text."""
    rng = random.Random(3)
    texts = [_prose(rng, rng.randint(1, 300)) for _ in range(60)]
    texts += [texts[5]] * 4 + [texts[6] + " end", texts[7].upper(), None, None, "", " \t\n", "a", "### $$$ %%%", "x y z " * 50]
    texts += ["line one here\nline one here\n\nother line", "ünï çödé 日本語 🙂 \x1c\x00", _prose(rng, 40_000), "q" * 50_000]
    return [(i, t, None, f"s{i % 4}" if i % 5 else None, "clash", None) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _components(nodes, linked):
    parent = {n: n for n in nodes}

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in linked:
        x, y = root(a), root(b)
        parent[max(x, y)] = min(x, y)
    return {n: root(n) for n in nodes}


def test_components_of_paths_stars_and_rings(spark):
    rng = random.Random(1)
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(200, 201), (201, 202), (202, 200)]
    edges += [(rng.randint(300, 400), rng.randint(300, 400)) for _ in range(60)] + [(7, 7), (None, 3)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    real = [(a, b) for a, b in edges if a is not None and a != b]
    assert got == _components({n for e in real for n in e}, real)


def _fingerprint(text):
    words = WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
    if not words:
        return 0
    hashes = [xxhash.xxh64(" ".join(words[i : i + 3]).encode(), seed=42).intdigest() for i in range(max(1, len(words) - 2))]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_simhash_groups_equal_brute_force(docs, rows, empty):
    prints = {r[0]: _fingerprint(r[1]) for r in rows}
    close = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 3]
    want = _components(prints, close)
    got = simhash.near_duplicates(docs).collect()
    assert {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in got} == {i: (prints[i], want[i]) for i in prints}
    assert simhash.near_duplicates(empty).count() == 0
    kept = simhash.keep_one_of_each_group(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == set(want.values())


def test_every_fingerprint_within_three_bits_is_linked(spark):
    rng = random.Random(8)
    pairs = []
    for _ in range(400):
        a = rng.getrandbits(64)
        b = a
        for bit in rng.sample(range(64), 3):
            b ^= 1 << bit
        pairs.append((a, b))
    signed = [(int(np.array(x, np.uint64).view(np.int64)),) for p in pairs for x in p]
    links = simhash.close_fingerprints(spark.createDataFrame(signed, "fingerprint long"))
    found = {frozenset((r.a % 2**64, r.b % 2**64)) for r in links.collect()}
    assert {frozenset(p) for p in pairs} <= found


def test_exact_duplicates_equal_brute_force(docs, rows, empty, spark):
    groups = collections.defaultdict(list)
    for r in rows:
        groups[r[1] or ""].append(r[0])
    want = {i: (max(ids), len(ids), i == max(ids), hashlib.sha256(t.encode()).hexdigest()) for t, ids in groups.items() for i in ids}
    got = exact_dedup.exact_duplicates(docs).collect()
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in got} == want and len(got) == len(rows)
    assert exact_dedup.exact_duplicates(empty).count() == 0
    kept = exact_dedup.drop_exact_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == len(groups)
    odd = spark.createDataFrame([(None, "t"), (None, "t"), (1, "t"), (1, "t")], "doc_id long, text string")
    assert {(r.keep_id, r.group_size) for r in exact_dedup.exact_duplicates(odd).collect()} == {(1, 4)}


def test_golomb_codes_give_the_values_back():
    rng = np.random.default_rng(5)
    for width, n in ((4, 16), (20, 1), (30, 5000), (52, 300), (12, 0)):
        values = np.unique(rng.integers(0, 1 << width, n))
        code = exact_dedup.golomb_encode(values, width)
        assert np.array_equal(exact_dedup.golomb_decode(code), values)
    assert len(exact_dedup.golomb_encode(np.unique(rng.integers(0, 1 << 30, 5000)), 30)) < 5000 * 2.6


def test_token_ids_round_trip(docs, rows, spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], tokens.RANK_FILE)
    codec = tokens.load_codec(spark, path)
    got = tokens.tokenize(docs, codec).select("doc_id", "n_tokens", "token_ids", tokens.decode_ids(codec, "token_ids").alias("back"))
    for r in got.collect():
        text = rows[r.doc_id][1] or ""
        assert np.frombuffer(r.token_ids, "<u4").tolist() == codec.encoding.encode_ordinary(text)
        assert bytes(r.back) == text.encode() and r.n_tokens * 4 == len(r.token_ids)
    assert codec.decode(np.array([codec.encoding.encode_ordinary("é")[0]], "<u4").tobytes())


def test_long_texts_are_cut_at_safe_places_only():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], tokens.RANK_FILE), "rb") as lines:
        encode = tokens.Codec(lines.read()).encoding.encode_ordinary
    rng = random.Random(2)
    for _ in range(300):
        text = "".join(rng.choices(["ab", " ", "  ", "\n", "'s", "12", "!?", " ", "\x1c", "é", "\t"], k=60))
        parts = list(tokens.parts_of(text, 7))
        assert "".join(parts) == text and [i for p in parts for i in encode(p)] == encode(text)


def test_very_long_white_space_keeps_its_ids():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], tokens.RANK_FILE), "rb") as lines:
        codec = tokens.Codec(lines.read())
    long = tokens.LONG_BLANK
    for text in (" " * long + "x", "a" + "\n" * long + "b" + " " * 2 * long, "a \x1c" + " \t" * long + "!", " " * (long + 1)):
        assert np.frombuffer(codec.encode(text), "<u4").tolist() == codec.encoding.encode_ordinary(text)
    text = "a" + " " * 3_000_000 + "b"
    assert codec.decode(codec.encode(text)) == text.encode()


def test_repeated_ids_lose_only_repeated_texts(spark):
    rows = [(1, "only here"), (1, "shared text"), (2, "shared text"), (2, "shared text"), (None, "shared text"), (None, "alone")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = exact_dedup.drop_exact_duplicates(docs).collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(1, "only here"), (2, "shared text"), (None, "alone")], key=str)
    near = simhash.keep_one_of_each_group(docs.where("doc_id is not null").replace(1, 3, "doc_id")).collect()
    assert {tuple(r) for r in near} == {(3, "only here"), (2, "shared text")}


def test_near_copies_without_an_id_are_removed(spark):
    rows = [(None, "no id here"), (None, "no id here"), (None, "NO ID here"), (7, "has an id"), (None, "has an id"), (None, "alone")]
    kept = simhash.keep_one_of_each_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.text.lower()) for r in kept) == [(0, "alone"), (0, "no id here"), (7, "has an id")]


def test_quality_counts_equal_brute_force(docs, rows, empty):
    for r in quality.apply_rules(docs).collect():
        text = rows[r.doc_id][1] or ""
        words = WORD.findall(text)
        windows = collections.Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
        repeated = {i + k for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for k in range(8)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        assert r.base_failed == (len(words) < 20 or 100 * len(repeated) > 30 * len(words)) and not (r.base_failed and r.kept)
    assert quality.apply_rules(empty).count() == 0


def test_mix_meets_targets(docs, rows, empty):
    got = mixing.mix_sources(docs).collect()
    assert got and sorted(got) == sorted(mixing.mix_sources(docs.repartition(7)).collect())
    by = collections.defaultdict(list)
    for r in got:
        by[rows[r.doc_id][3]].append(r)
        assert r["size"] == len(WORD.findall(rows[r.doc_id][1] or "")) and r.taken <= 3 * r["size"]
    for part in by.values():
        longest = max(r["size"] for r in part)
        assert part[0].source_size == sum(r["size"] for r in part)
        assert abs(sum(r.taken for r in part) - part[0].target) <= longest and part[0].target <= 3 * part[0].source_size
    assert abs(sum(p[0].target for p in by.values()) - sum(r["size"] for r in got)) < 1e-3
    taken = mixing.take_mix(docs)
    assert taken.columns == docs.columns and taken.count() == sum(r.copies for r in got)
    assert mixing.mix_sources(empty).count() == 0


def test_source_targets_reshare_what_exceeds_a_source(spark):
    sizes = {"a": 10, "b": 1000, "c": 500, None: 5}
    got = {r.source: r.target for r in mixing.source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long")).collect()}
    assert got["a"] == 30 and got[None] == 15
    assert got["b"] == pytest.approx(2 * got["c"]) and sum(got.values()) == pytest.approx(1515)


def test_shards_fit_their_limit(spark):
    rng = random.Random(4)
    rows = [(i, rng.randint(0, 400)) for i in range(3000)] + [(None, 50)] * 500 + [(7, 100)] * 300 + [(9999, 50_000), (5, None)]
    got = sharding.assign_shards(spark.createDataFrame(rows, "doc_id long, n_bytes long"), limit=10_000).collect()
    assert len(got) == len(rows)
    sizes, counts = collections.Counter(), collections.Counter()
    for r in got:
        sizes[r.shard] += r.n_bytes
        counts[r.shard] += 1
    assert all(sizes[r.shard] == r.shard_bytes and (r.shard_bytes <= 10_000 or r.shard_rows == 1) for r in got)
    # Prefixes cover the address space without overlap, and siblings together would be too large.
    names = sorted(sizes)
    assert not any(b.startswith(a) for a, b in zip(names, names[1:]))
    for name in names:
        sibling = name[:-1] + "10"[int(name[-1])]
        assert sibling not in sizes or sizes[name] + sizes[sibling] > 10_000
    assert sharding.assign_shards(spark.createDataFrame([], "doc_id long, n_bytes long")).count() == 0


def test_archives_round_trip(spark, tmp_path):
    pages = [(1, "u", "same"), (2, None, "same"), (3, "u\r\nx: y", None), (4, "u", ""), (5, "u", "é" * 1_500_000), (6, "u", "WARC/1.1\r\n\r\n")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    chunks = warc.read_archives(warc.write_archives(warc.plan_records(table), f"file://{tmp_path}")).collect()
    payload = collections.defaultdict(bytes)
    for r in sorted(chunks, key=lambda r: (r.record_id, r.chunk_no)):
        payload[r.record_id] += bytes(r.data)
        assert len(r.data) <= warc.CHUNK_BYTES
    ends = {r.record_id: r for r in chunks if r.is_last}
    for i, _, html in pages:
        body = (html or "").encode()
        assert ends[i].payload_digest == base64.b32encode(hashlib.sha1(body).digest()).decode() and ends[i].payload_bytes == len(body)
        assert payload[i] == (body if ends[i].record_type == "response" else b"")
    assert {i: r.refers_to for i, r in ends.items()} == {1: 2, 2: None, 3: 4, 4: None, 5: None, 6: None}
    name = next(tmp_path.glob("*.warc.gz")).read_bytes()
    with pytest.raises(EOFError):
        list(warc.read_chunks(io.BytesIO(name[: len(name) // 2])))


def test_pages_archived_twice_under_one_id_keep_every_payload(spark, tmp_path):
    pages = [(1, "u", "old"), (1, "u", "new"), (2, "u", "old"), (4, "u", "both"), (4, "u", "twins"), (5, "u", "both"), (6, "u", "twins")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    chunks = warc.read_archives(warc.write_archives(warc.plan_records(table), f"file://{tmp_path}")).collect()
    assert sorted((r.record_id, bytes(r.data).decode(), r.refers_to or 0) for r in chunks) == [
        (1, "", 2), (1, "new", 0), (2, "old", 0), (4, "", 5), (4, "", 6), (5, "both", 0), (6, "twins", 0)]


def test_repeated_passages_are_found_wherever_they_stand(spark):
    rng = random.Random(6)
    passage = _prose(rng, 51)
    words = _prose(rng, 120).split()
    near = words[:60] + ["typo"] + words[61:]
    texts = [f"{_prose(rng, 40)} {passage} {_prose(rng, 33)}", f"{_prose(rng, 17)}\n{passage}", f"{_prose(rng, 90)} {passage.upper()}"]
    texts += [" ".join([_prose(rng, 50), *words]), " ".join([_prose(rng, 9), *near])]
    texts += [_prose(rng, 200) for _ in range(30)] + [None, "", "again and " * 500, "short"]
    got = passages.repeated_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id for r in got} == {0, 1, 2, 3, 4}
    assert {r.doc_id for r in got if not r.removed} == {0, 3}
    for r in got:
        assert 0 <= r.start_word < r.end_word <= len(texts[r.doc_id].split())
    assert passages.repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def _marked(spark, texts):
    """The word positions removed from each text."""
    got = passages.repeated_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).where("removed").collect()
    return [{w for r in got if r.doc_id == i for w in range(r.start_word, r.end_word)} for i in range(len(texts))]


def test_every_edited_version_of_a_passage_is_removed_but_one(spark):
    rng = random.Random(8)
    words, texts = _prose(rng, 100).split(), []
    for i in range(60):
        version = words.copy()
        version[rng.randrange(100)] = f"edit{i}"
        texts.append(" ".join([_prose(rng, 30), *version, _prose(rng, 30)]))
    marked = _marked(spark, texts)
    assert not marked[0] and all(len(m & set(range(30, 130))) >= 95 for m in marked[1:])


def test_copied_passages_are_removed_from_first_to_last_word(spark):
    rng = random.Random(9)
    texts, want = [], []
    for i in range(40):
        passage, before = _prose(rng, 51 + i), rng.randrange(60)
        texts += [f"{_prose(rng, 20)} {passage} {_prose(rng, 20)}", f"{_prose(rng, before)} {passage} {_prose(rng, 30)}"]
        want += [set(), set(range(before, before + 51 + i))]
    for got, words in zip(_marked(spark, texts), want):
        assert words <= got and len(got) <= len(words) + 2


def test_passages_with_one_word_changed_are_removed_whole(spark):
    rng = random.Random(10)
    texts = []
    for i in range(40):
        words = _prose(rng, 51).split()
        texts += [" ".join([_prose(rng, 20), *words, _prose(rng, 20)]), " ".join([_prose(rng, 30), *words[:25], "changed", *words[26:], _prose(rng, 9)])]
    assert all(set(range(30, 81)) <= got for got in _marked(spark, texts)[1::2])


def test_bands_reach_the_recall_asked_for():
    for recall in (0.9, 0.95, 0.99):
        bands = passages.tune_bands(0.8, recall, 2)
        assert 1 - (1 - 0.8**2) ** bands >= recall > 1 - (1 - 0.8**2) ** (bands - 1)


def test_similar_paragraphs_share_a_band_as_often_as_their_similarity_says():
    shingles, others = np.random.default_rng(3).integers(0, 2**63, (2, 9, 20000)).astype(np.uint64)
    keys = passages.band_keys(shingles)
    assert len(keys) == passages.tune_bands() and len(np.unique(keys)) == keys.size
    assert (passages.band_keys(shingles[::-1]) == keys).all()
    for changed in (1, 3):
        other = np.concatenate((others[:changed], shingles[changed:]))
        similarity = (9 - changed) / (9 + changed)
        shared = (passages.band_keys(other) == keys).any(axis=0).mean()
        assert abs(shared - (1 - (1 - similarity**passages.ROWS) ** len(keys))) < 0.02


def test_only_paragraphs_that_share_a_band_are_candidates(spark):
    rng = random.Random(14)
    passage = _prose(rng, 60).split()
    texts = [" ".join([_prose(rng, 40), *passage, _prose(rng, 40)]), " ".join([_prose(rng, 70), *passage[:30], "edit", *passage[30:]])]
    texts += [_prose(rng, 200) for _ in range(20)] + [None, "", "short"]
    got = passages.similar_paragraphs(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id for r in got} == {0, 1}
    for r in got:
        first = (40, 70)[r.doc_id]
        assert len(r.starts) >= 2 and all(first - 12 < s < first + 61 for s in r.starts)


def test_languages_and_toxicity_on_held_out_texts(spark, docs, empty):
    rng = random.Random(12)
    letters = {"aa": "abcdefgh", "bb": "ghijklmn", "cc": "opqrstuü"}
    rows, labels = [], []
    for i in range(900):
        lang, bad = list(letters)[i % 3], i % 8 == 0
        text = _prose(rng, rng.randint(20, 80), letters[lang]) + (" " + " ".join(rng.choices(["xvile", "zfoul"], k=3)) if bad else "")
        rows.append((i, text, lang, "s", "clash", None))  # invented insults stand for toxic words
        if i % 5 < 2:
            labels.append((i, int(bad)))
    known = spark.createDataFrame(rows, SCHEMA)
    found = [r for r in language.identify(known, language.learn_languages(known)).collect() if r.held_out]
    assert np.mean([r.lang_pred == rows[r.doc_id][2] for r in found]) > 0.98 and all(0 <= r.score <= 1 for r in found)
    scorer = toxicity.train_scorer(known, spark.createDataFrame(labels, "doc_id long, toxic int"))
    scored = [r for r in toxicity.score_toxicity(known, scorer).collect() if r.held_out]
    assert np.mean([r.predicted == (r.doc_id % 8 == 0) for r in scored]) > 0.95
    # Texts without letters, and tables without anything to learn from.
    odd = {r.doc_id: r.lang_pred for r in language.identify(docs, language.learn_languages(known)).collect()}
    assert [odd[r.doc_id] for r in docs.collect() if not re.search(r"[^\W\d_]", r.text or "")] == ["und"] * 5
    nothing = language.identify(docs, language.learn_languages(empty))
    assert {r.lang_pred for r in nothing.collect()} == {"und"}
    none = toxicity.train_scorer(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert {r.predicted for r in toxicity.score_toxicity(docs, none).collect()} == {0}


def test_rows_are_dropped_where_they_lie(spark, tmp_path):
    """Equal and nearly equal rows over several files, with one id for different texts and clashing column names."""
    rows = [(i % 7 or None, f"text number {i % 5}", i, "x") for i in range(60)]
    spark.createDataFrame(rows, "doc_id long, text string, row long, file string").repartition(4).write.parquet(str(tmp_path / "docs"))
    docs = spark.read.parquet(str(tmp_path / "docs"))
    for keep, best in ((exact_dedup.drop_exact_duplicates, max), (simhash.keep_one_of_each_group, min)):
        kept = keep(docs).collect()
        assert len(kept) == 5 and {tuple(r) for r in kept} <= set(rows)
        assert all(r.doc_id == best(i[0] for i in rows if i[0] and i[1] == r.text) for r in kept)
    whole = exact_dedup.drop_exact_duplicates(docs.where("row < 5"))
    assert "Exchange" not in whole._jdf.queryExecution().optimizedPlan().toString() and whole.count() == 5


def test_archives_are_read_by_many_tasks(spark, tmp_path):
    pages = spark.createDataFrame([(i, f"http://x/{i}", f"<p>{i}</p>") for i in range(40)], "page_id long, url string, html string")
    files = warc.write_archives(warc.plan_records(pages.repartition(5)), f"file://{tmp_path}")
    assert warc.read_archives(files).rdd.getNumPartitions() == files.count()
