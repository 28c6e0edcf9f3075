"""The language-model operators against brute force, exact round trips and held-out accuracy, on small rows.

All texts are made up for the tests.
"""

from __future__ import annotations

import os
import random
import re
import textwrap
import zlib

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from leasekit.llm import (fingerprints, license_texts, mixing, quality, quotations, simhash,
                          token_files, unigram, vector_file)

FOLDER = os.environ["TOKENIZER_DIR"]
RANDOM = random.Random(3)
WORDS = ["The", "quick", "brown,", "fox", "jumps.", "Über", "ça", "it's", "naïve", "☃", "a.b,c", "(odd).", "x" * 60]
BASE = " ".join(RANDOM.choice(WORDS) + str(i % 7) for i in range(300))
ODD_TEXTS = [None, "", " ", "\n\t lead and trail \n", "one", BASE, BASE, BASE + " more", "no break 　 wide",
             "A" * 5000, " ".join(RANDOM.choice(WORDS) for _ in range(20_000)), "two  spaces\n\n\nlines",
             "<|ENDOFTEXT|> plain", "é combining"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i * 3, text, "en", "src", len(text or ""), "extra") for i, text in enumerate(ODD_TEXTS)]
    # "shard", "ids" and "words" are names that the operators use themselves.
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, shard string") \
        .withColumn("ids", F.lit(1)).withColumn("words", F.lit("w")).repartition(3)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.filter("false")


def test_token_files_hold_what_the_tokenizer_gives(spark, docs, empty, scratch_dir):
    with open(f"{FOLDER}/word_bpe_49k.json", encoding="utf-8") as file:
        source = file.read()
    token_files.write_token_files(docs, f"{scratch_dir}/tokens", source)
    found = {r.doc_id: r for r in token_files.read_token_files(spark, f"{scratch_dir}/tokens").collect()}
    tokenizer, start = Tokenizer.from_str(source), 0
    for i, text in enumerate(ODD_TEXTS):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        row = found[i * 3]
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4")))
        start += len(ids)
    last = token_files.document_ids(spark, f"{scratch_dir}/tokens", 3 * (len(ODD_TEXTS) - 1))
    assert last.tolist() == ids
    assert token_files.document_ids(spark, f"{scratch_dir}/tokens", 1) is None
    token_files.write_token_files(empty, f"{scratch_dir}/none", source)
    assert token_files.read_token_files(spark, f"{scratch_dir}/none").count() == 0


@pytest.mark.parametrize("width", [1, 5, 13, 16, 17, 32])
def test_packed_ids_unpack_from_any_place(width):
    ids = np.random.default_rng(width).integers(0, 1 << width, 101).astype(np.uint32)
    packed = token_files.pack(ids, width)
    assert len(packed) == 13 * width
    for start, count in ((0, 101), (3, 9), (8, 8), (100, 1)):
        assert token_files.unpack(packed, width, start, count).tolist() == ids[start:start + count].tolist()


def _shingles(text, n=5):
    words = [w for w in re.split(r"\s+", (text or "").lower()) if w]
    return {tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def test_fingerprints_estimate_overlaps_and_merge(spark, docs):
    other = F.concat_ws(" ", F.expr("substring(text, 1, length(text) div 2)"), F.lit("and now another end of it all"))
    both = fingerprints.with_fingerprint(docs.withColumn("other", other), "text", "a")
    both = fingerprints.with_fingerprint(both, "other", "b")
    for row in both.select("text", "other", "a", "b", fingerprints.resemblance("a", "b").alias("near"),
                           fingerprints.containment("b", "a").alias("inside"),
                           fingerprints.distinct_shingles("a").alias("n")).collect():
        a, b = _shingles(row.text), _shingles(row.other)
        assert abs(row.near - len(a & b) / max(1, len(a | b))) < 0.15
        assert abs(row.inside - len(a & b) / max(1, len(b))) < 0.25
        assert row.n == len(a) if len(a) < 128 else abs(row.n / len(a) - 1) < 0.3
    parts = both.select(F.lit(1).alias("k"), F.explode(F.array("a", "b")).alias("f"))
    merged = fingerprints.merge_fingerprints(parts, "k", "f").first().f
    assert merged == sorted({h for r in both.collect() for h in [*r.a, *r.b]})[:128]


def test_near_duplicates_match_all_pairs(spark, docs, empty):
    random_texts = [(1000 + i, " ".join(RANDOM.choices("abcdefgh", k=RANDOM.randint(1, 12)))) for i in range(400)]
    rows = docs.select("doc_id", "text").union(spark.createDataFrame(random_texts, "doc_id long, text string"))
    texts = {r.doc_id: r.text for r in rows.collect()}
    prints = {i: simhash.fingerprint(t, 4) for i, t in texts.items()}
    words = "a b c d e".split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 4]), 42) for i in (0, 1)]
    assert simhash.fingerprint("A b\tc D e", 4) == hashes[0] & hashes[1]
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for i in prints:
            best = min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 4)
            changed |= best < group[i]
            group[i] = min(group[i], best)
    found = {r.doc_id: r.component_id for r in simhash.near_duplicate_groups(rows, 4, 4).collect()}
    assert found == group
    assert simhash.near_duplicate_groups(empty, 4, 4).count() == 0
    kept = simhash.without_near_duplicates(docs, 4, 4)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i in found if i < 1000 and found[i] == i}


@pytest.mark.parametrize("bands", [1, 2, 3, 5])
def test_every_close_pair_meets_in_a_shard(spark, bands):
    draw = np.random.default_rng(bands)
    centres = draw.integers(0, 1 << 63, 60)
    points = np.unique([int(c) ^ (1 << int(a)) ^ (1 << int(b)) for c in centres for a, b in draw.integers(0, 62, (20, 2))])
    table = spark.createDataFrame([(int(p),) for p in points], "fingerprint long")
    links = simhash.near_links(table, 4, bands=bands, shard_size=50).collect()
    parent = {int(p): int(p) for p in points}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        parent[root(a)] = root(b)
    for i, p in enumerate(points):
        for q in points[i + 1:][np.bitwise_count(points[i + 1:] ^ p) <= 4]:
            assert root(int(p)) == root(int(q))


def test_every_close_pair_meets_in_a_part_of_its_shard():
    random_bits = np.random.default_rng(1)
    mask, reach = (1 << 21) - 1, 1
    spread = random_bits.integers(0, 1 << 63, 20_000, dtype=np.uint64)
    close = spread[:500] ^ (np.uint64(1) << random_bits.integers(0, 64, 500).astype(np.uint64))
    points = np.unique(np.concatenate([spread, close]))
    parts = [set(part.tolist()) for part in simhash.cut_shard(points, mask, reach)]
    assert max(map(len, parts)) < 2_000 and set().union(*parts) == set(points.tolist())
    assert all(any(a in part and b in part for part in parts) for a, b in zip(spread[:500].tolist(), close.tolist()))
    same = np.arange(2_000, dtype=np.uint64) << np.uint64(21)  # alike in all bits of the mask
    assert [len(part) for part in simhash.cut_shard(same, mask, reach)] == [2_000]


def test_top_products_match_brute_force(spark):
    draw = np.random.default_rng(5)
    exact = [(i, [float(x) for x in draw.normal(size=8).round(1)]) for i in range(300)] + [(300, [0.5] * 8), (301, [0.5] * 8)]
    odd = [(900, None), (901, [1.0, None] * 4), (902, [float("nan")] * 8), (903, [float("inf")] * 8), (904, []), (905, [1.0])]
    table = spark.createDataFrame(exact + odd, "vec_id long, embedding array<float>").repartition(4)
    found = vector_file.top_products(table, table.filter("vec_id % 50 = 0 OR vec_id > 900"), 10, 1024).collect()
    vectors = {i: np.floor(1024 * np.array(v, np.float32).astype(float)).astype(int) for i, v in exact}
    want = [(q, rank, i, s) for q in vectors if q % 50 == 0 for rank, (s, i) in enumerate(sorted(
        ((int(vectors[q] @ v), i) for i, v in vectors.items() if i != q), key=lambda x: (-x[0], x[1]))[:10], 1)]
    assert sorted(map(tuple, found)) == sorted(want)
    assert vector_file.top_products(table.filter("false"), table, 10, 1024).count() == 0


def test_mixture_meets_its_targets(spark, empty):
    common = {"en": "the of and to", "fr": "le de et la", "de": "der die und das"}
    rows = [(i, f"{common[lang]} w{i}", lang) for i, lang in enumerate(["en"] * 60 + ["fr"] * 25 + ["de"] * 15)]
    table = spark.createDataFrame([*rows, (100, None, None), (101, "zzz", "en")], "doc_id long, text string, lang string")
    labels = table.filter("doc_id % 2 = 0").select("doc_id", F.col("lang").alias("domain"))
    targets = {"en": 0.4, "fr": 0.3, "de": 0.3}
    mix, members = mixing.fit_mixture(table, labels, targets, least_rate=1.0)
    sums = members.select((mix.rate() * F.col("tokens")).alias("n"), "membership").agg(
        *[F.sum(F.col("n") * F.col("membership")[i]) for i in range(3)]).first()
    assert [s / sum(sums) for s in sums] == pytest.approx([targets[d] for d in mix.domains], abs=0.002)
    mixed = mixing.mixed_documents(table, mix)
    assert mixed.columns == table.columns and mixed.select("doc_id").distinct().count() == 102
    nothing, none = mixing.fit_mixture(empty, empty.select("doc_id", F.col("lang").alias("domain")), targets)
    assert none.count() == 0 and mixing.mixed_documents(empty, nothing).count() == 0


def test_conversations_are_rebuilt_from_quotations(spark):
    # Invented mails; the fourth answers one paragraph only, and "Hello" begins two conversations.
    mails = [(1, "Hello"), (2, "Hi there\n> Hello"), (3, "First point.\nSecond point!\n> Hi there\n>> Hello"),
             (4, "Agreed\n> second   POINT"), (5, "Hello"), (6, "Welcome\n> Hello"), (7, None), (None, "lost"), (7, None)]
    rows = quotations.conversations(spark.createDataFrame(mails, "message_id long, text string")).collect()
    assert [(r.conversation_id, r.depth, r.message_id, r.reply_to, r.text) for r in rows] == [
        (1, 0, 1, None, "Hello"), (1, 1, 2, 1, "Hi there"), (1, 2, 3, 2, "First point.\nSecond point!"),
        (1, 3, 4, 3, "Agreed"), (5, 0, 5, None, "Hello"), (5, 1, 6, 5, "Welcome"), (7, 0, 7, None, "")]


def test_replies_go_to_the_message_with_most_quoted_lines(spark):
    # Invented mails; later ones share a greeting, or single lines, with the one that is answered.
    mails = [(1, "Hi all,\nServer down.\nMore details."), (2, "Hi all,\nLunch?"), (3, "Looking\n> Hi all,\n> Server down."),
             (4, "Red\nGreen\nBlue\nGrey"), (5, "Red\nsky"), (6, "Green\ntea"), (7, "Blue\nsea"), (8, "Yes\n> Red\n> Green\n> Blue")]
    rows = quotations.conversations(spark.createDataFrame(mails, "message_id long, text string")).collect()
    assert {r.message_id: r.reply_to for r in rows if r.reply_to} == {3: 1, 8: 4}


def test_quality_is_learned(spark, docs, empty):
    rows = [(i, " ".join(RANDOM.choices(["some", "plain", "words", "here"], k=30)) if i % 3 else "BUY!! NOW!! " * 12, "en",
             f"s{i % 4}", 300) for i in range(900)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    labels = table.filter("doc_id < 400").select("doc_id", (F.col("doc_id") % 3 != 0).cast("int").alias("quality"))
    model = quality.fit_quality(table, labels)
    scored = quality.with_quality(table, model).filter("doc_id >= 400").collect()
    assert np.mean([(r.quality_score >= 0.5) == (r.doc_id % 3 != 0) for r in scored]) > 0.98
    assert quality.with_quality(docs, model).count() == len(ODD_TEXTS)
    assert quality.with_quality(empty, model).count() == 0
    assert quality.fit_quality(table, labels.filter("false")) is None


def test_unlabelled_documents_teach_new_words(spark):
    # Made up: few documents are labelled, and other words of the same two sources are only in unlabelled ones.
    def text(i):
        return (["plain words here", "buy cheap pills"] if i < 200 else ["calm prose there", "win free prizes"])[i % 2]

    docs = spark.createDataFrame([(i, text(i), "en", "ab"[i % 2], 16) for i in range(2_000)],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    views = quality.document_views(docs, docs.filter("doc_id < 200").selectExpr("doc_id", "1 - doc_id % 2 AS quality"))
    new = quality.text_view(pa.array([text(200), text(201)]))
    before, after = [np.subtract(*quality.co_train(views, rounds=rounds).text.odds(new)) for rounds in (0, 6)]
    assert after > before + 1
    scored = quality.scored_views(views, quality.co_train(views)).collect()
    assert len(scored) == 2_000 and all((r.quality_score >= 0.5) == (r.doc_id % 2 == 0) for r in scored)
    assert quality.scored_views(views, None).filter("quality_score IS NULL").count() == 2_000


def test_license_copies_are_found(spark, docs, empty):
    known = license_texts.known_licenses(spark)
    mit = known.filter("license_id = 'MIT'").first().text
    copies = [(1, mit.upper().replace(", ", ",\n")), (2, mit.replace("<year> <copyright holders>", "2020 Someone, Inc.")),
              (3, mit.replace("sublicense", "sub-license")), (4, mit + " But not on Sundays."), (5, None), (6, " . ")]
    found = license_texts.find_licenses(spark.createDataFrame(copies, "doc_id long, text string"), known).collect()
    assert {r.doc_id: r.license_id for r in found} == {1: "MIT", 2: "MIT", 3: "MIT", 4: None, 5: None, 6: None}
    assert license_texts.find_licenses(docs, known).count() == len(ODD_TEXTS)
    assert license_texts.find_licenses(empty, known).count() == 0


def test_licenses_are_found_in_any_line_width(spark):
    known = license_texts.known_licenses(spark)
    copies = []
    for name, text in known.filter("license_id NOT LIKE '%GPL%'").collect():  # these have notices inside paragraphs
        for notice in ("Copyright (c) 2020 Someone, Inc.", "Copyright 2019-2021 The Authors. All rights reserved.", "Copyright The Authors"):
            own = re.sub(r"(?m)^(Copyright )?\([cC]\) <year>.*$", notice, text)
            copies += [(name, "\n\n".join(textwrap.fill(part, width) for part in own.split("\n\n"))) for width in range(60, 101)]
        copies.append((name, " ".join(text.split())))
    rows = [(i, text) for i, (_, text) in enumerate(copies)]
    found = license_texts.find_licenses(spark.createDataFrame(rows, "doc_id long, text string"), known).collect()
    assert [(r.doc_id, r.license_id) for r in found if r.license_id != copies[r.doc_id][0]] == []


def test_licenses_are_found_without_title_and_closing_notes(spark):
    known = license_texts.known_licenses(spark)
    holders = ", ".join(f"Holder {i} of Somewhere" for i in range(30))  # made up, and longer than any usual line
    texts = {row.license_id: row.text for row in known.collect()}
    copies = [(name, text) for name, text in texts.items()]
    copies += [(name, texts[name].split("END OF TERMS AND CONDITIONS")[0] + "END OF TERMS AND CONDITIONS\n")
               for name in ("Apache-2.0", "GPL-2.0", "GPL-3.0")]
    copies += [("MIT", texts["MIT"].split("\n\n", 1)[1]),
               ("MIT", re.sub("(?m)^Copyright .*$", f"Copyright {holders}, 2021", texts["MIT"])),
               (None, texts["Apache-2.0"].replace("perpetual", "")), (None, texts["GPL-3.0"] + "\nAnd more.")]
    rows = [(i, text) for i, (_, text) in enumerate(copies)]
    found = license_texts.find_licenses(spark.createDataFrame(rows, "doc_id long, text string"), known).collect()
    assert [(r.doc_id, r.license_id) for r in found if r.license_id != copies[r.doc_id][0]] == []


def test_pieces_decode_to_the_text(spark, docs, empty):
    model = unigram.default_model()
    found = unigram.decode_pieces(unigram.encode_pieces(docs, model, ranked=True), model).collect()
    assert {r.doc_id: r.text for r in found} == {i * 3: t or "" for i, t in enumerate(ODD_TEXTS)}
    assert unigram.encode_pieces(empty, model, ranked=True).count() == 0


def test_cuts_have_the_best_score():
    pieces = {p: (i + 256, RANDOM.uniform(-9, -2)) for i, p in enumerate(["a", "b", "ab", "ba", "aba", "▁", "▁a", "▁ab", "é", "éa"])}
    model = unigram.Unigram(pieces, list(range(256)))

    def best(text):
        if not text:
            return 0.0
        ways = [score + best(text[len(p):]) for p, (_, score) in pieces.items() if text.startswith(p)]
        return max(ways + ([] if text[0] in pieces else [model.unknown + best(text[1:])]))

    for _ in range(200):
        word = "".join(RANDOM.choices("abéx", k=RANDOM.randint(1, 9)))
        marked = unigram.MARKER + word
        for ids in (model.cut(marked.encode()), model.encode([word])[0].tolist()):
            assert b"".join(model.bytes[i] for i in ids).decode() == " " + word
            got = sum(model.scores[i] for i in ids) + word.count("x") * model.unknown
            assert got == pytest.approx(best(marked))


def test_marks_after_any_letter_are_encoded_like_the_tokenizer_does():
    with open(f"{FOLDER}/word_bpe_49k.json", encoding="utf-8") as file:
        encoder = token_files.WordEncoder(Tokenizer.from_str(file.read()))
    letters = [chr(i) for i in range(0x30, 0x20000) if chr(i).isalnum()]
    texts = [" ".join(f"{c}{mark} b{c}{mark}" for c in letters[i:i + 2_000]) for i in range(0, len(letters), 2_000) for mark in ".,"]
    ids, bounds = encoder.encode(pa.array(texts), 1)
    for text, start, stop in zip(texts, bounds, bounds[1:]):
        assert ids[start:stop].tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids + [1]


def test_stages_keep_the_columns_and_texts_of_documents(spark):
    """Columns may be called like what the operators count, and two texts may share an id."""
    words = ["the of and to", "le de et la", "der die und das"]
    rows = [(i, f"{words[i % 3]}\nw{i} x{i * 7} y{i * 3}", "en fr de".split()[i % 3], -1, "kept", 0.0) for i in range(60)]
    odd = [(60, "one text", "en"), (60, "quite another text of more words", "en"), (60, "one text", "en"), (None, None, None), (61, "", None)]
    columns = "doc_id long, text string, lang string, tokens int, membership string, quality_score double"
    docs = spark.createDataFrame(rows + [(*r, -1, "kept", 0.0) for r in odd], columns)
    kept = simhash.without_near_duplicates(docs, 4, 0)
    assert sorted(r.text for r in kept.filter("doc_id = 60").collect()) == ["one text", "quite another text of more words"]
    labels = docs.select("doc_id", F.col("lang").alias("domain"))
    mix, members = mixing.fit_mixture(kept, labels, {"en": 1, "fr": 1, "de": 1}, least_rate=1.0)
    assert mix.miss <= 0.001
    assert {r.tokens for r in members.filter("doc_id < 60").collect()} == {7} and members.filter("doc_id IS NULL").first().tokens == 0
    mixed = mixing.mixed_documents(kept, mix)
    assert mixed.columns == docs.columns
    assert {(r.tokens, r.membership, r.quality_score) for r in mixed.collect()} == {(-1, "kept", 0.0)}
    scored = quality.with_quality(docs, None)
    assert scored.columns == docs.columns and scored.filter("quality_score IS NOT NULL").count() == 0
