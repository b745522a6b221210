"""The corpus operators against plain restatements, on small tables with odd rows.

All texts, names and identifiers here are made up for the tests.
"""

import base64
import hashlib
import json
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from spendcast.llm import exact_dedup, language_id, line_dedup, mixing, ngram_join, packing, pii, quality, sharding, warc
from spendcast.llm.common import numbered

# Extra columns carry names that the operators use themselves.
SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, size long, digest string, "
          "words string, copies int, component string, bucket string, ref int, _class int, lines string")
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def vocabulary(seed, count=300):
    rng = random.Random(seed)
    return ["".join(rng.choice("abcdefghilmnoprstu") for _ in range(rng.randint(2, 8))) for _ in range(count)]


def prose(seed, count, words=vocabulary(0)):
    rng = random.Random(seed)
    return " ".join(rng.choice(words) for _ in range(count))


def odd_texts():
    base = prose(1, 200)
    near = base.split(" ")
    near[50] = "changed"
    return [(1, base), (2, " ".join(near)), (3, base), (4, base.replace(" ", "\n ")), (5, None), (6, ""), (7, " \t\n"),
            (8, "one two"), (9, "ONE  two"), (10, "### $$$ 12"), (None, None), (None, base), (11, prose(2, 60)),
            (11, prose(2, 60)), (12, prose(3, 30_000)), (13, "x" * 50_000), (14, "naïve \U0001f600 café " * 20),
            (15, "Stop 1.2.3.4 or 1.2.3.999, mail a.b@c.de or a@b. Card 4111 1111 1111 1111, call +49 (30) 123-4567.")]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en" if i and i % 2 else None, None if i == 8 else f"s{(i or 0) % 3}", 0, 9, "d", "w", 7, "c", "b", 1, 2, "l")
            for i, t in odd_texts()]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def nothing(docs):
    return docs.where("false")


def test_numbering_is_gapless_over_many_blocks(spark):
    rows = spark.range(500).selectExpr("id % 3 as g", "id % 50 as x")
    got = defaultdict(list)
    for r in numbered(rows, ["g"], ["x"], "n", rows_per_block=40).collect():
        got[r.g].append(r.n)
    assert all(sorted(v) == list(range(len(v))) for v in got.values()) and len(got) == 3


def test_archives_return_every_page(spark, scratch):
    page = "<p>" + "café \r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n" * 3000 + "</p>"
    pages = [(1, "http://a", "x"), (2, None, "x"), (3, "u\r\nv", None), (4, "u", ""), (5, "u", page), (6, "u", page), (5, "u", page),
             (None, "u", "y"), (7, "u", "\r\n\r\n")]
    table = spark.createDataFrame([(*p, 1) for p in pages], "page_id long, url string, html string, digest int")
    warc.write_archive(table, scratch + "/a")
    records = warc.read_archive(spark, scratch + "/a").collect()
    assert len({r.record_id for r in records}) == len(records) == len(pages) and all(r.whole for r in records)
    assert Counter(r.record_id.split(":")[2] for r in records if r.record_type == "revisit") == {"2": 1, "4": 1, "5": 1, "6": 1}
    got = {r.record_id.split(":")[2]: r for r in sorted(records, key=lambda r: r.record_type, reverse=True)}
    first = {}
    for number, _, html in sorted((p for p in pages if p[0]), key=lambda p: p[0]):
        r, payload = got[str(number)], (html or "").encode()
        keeper = first.setdefault(payload, number)
        assert r.payload_bytes == len(payload)
        assert r.payload_digest == "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert r.record_type == ("response" if keeper == number else "revisit")
        assert bytes(r.payload) == payload if keeper == number else r.refers_to.split(":")[2] == str(keeper)


def test_pages_without_id_keep_their_addresses(spark, scratch):
    long = "<p>" + "word " * 20_000 + "</p>"
    pages = [(None, "http://a", ""), (None, "http://b", None), (None, "http://c", long), (7, "http://d", long), (7, "http://e", long)]
    warc.write_archive(spark.createDataFrame(pages, "page_id long, url string, html string"), scratch + "/a", revisit_from=1 << 30)
    got = warc.read_archive(spark, scratch + "/a").collect()
    assert sorted((r.target_uri, bytes(r.payload).decode(), r.whole) for r in got) == [(url, html or "", True) for _, url, html in pages]


def test_missing_segments_and_broken_chunks_are_reported(spark, scratch):
    head, body = "HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n3;x=1\r\n", "abc\r\n0\r\n\r\n"

    def record(number, page, block):
        last = f"WARC-Segment-Total-Length: {len(head + body)}\r\n" if number == 2 else ""
        return (f"WARC/1.1\r\nWARC-Type: {'response' if number == 1 else 'continuation'}\r\nWARC-Record-ID: <{page}{number}>\r\n"
                f"WARC-Segment-Number: {number}\r\nWARC-Segment-Origin-ID: <{page}1>\r\n{last}"
                f"Content-Length: {len(block)}\r\n\r\n{block}\r\n\r\n")

    text = record(2, "a", body) + record(1, "a", head) + record(1, "b", head)
    os.makedirs(scratch + "/w")
    with open(scratch + "/w/x.warc", "w", newline="") as file:
        file.write(text)
    got = {r.record_id: r for r in warc.read_archive(spark, scratch + "/w").collect()}
    assert bytes(got["<a1>"].payload) == b"abc" and got["<a1>"].whole and not got["<b1>"].whole
    assert warc.dechunk(b"3;x=1\r\nabc\r\n0\r\n\r\n") == b"abc" and warc.dechunk(b"4\r\nabc\r\n0\r\n\r\n") is None
    assert warc.dechunk(b"3\r\nabc\r\n") is None


def test_archives_keep_pages_that_look_like_record_starts(spark, scratch):
    mark, chunk = "WARC/1.1", warc.CHUNK_CHARS
    texts = [mark, "x" + mark, mark + "\r\n", mark + mark] + ["y" * (chunk - i) + mark + tail for i in range(12) for tail in ("", "\r\nz")]
    rows = [(i, "http://a/" + end, t) for i, (t, end) in enumerate(zip(texts, [mark, mark + " ", mark + "  ", ""] * 7))]
    warc.write_archive(spark.createDataFrame(rows, "page_id long, url string, html string"), scratch + "/marks")
    found = {int(r.record_id.split(":")[2]): r for r in warc.read_archive(spark, scratch + "/marks").collect()}
    assert len(found) == len(rows) and all(r.whole for r in found.values())
    assert {i: r.target_uri for i, r in found.items()} == {i: url for i, url, _ in rows}
    assert {i: bytes(r.payload).decode() for i, r in found.items() if r.record_type == "response"} == {i: t for i, _, t in rows}


def test_exact_deduplication(docs, nothing):
    groups = defaultdict(list)
    for i, text in odd_texts():
        groups[hashlib.sha256(re.sub(r"[\x20\x09-\x0D]", "", text or "").encode()).hexdigest()].append((i is None, -len(text or ""), i or 0, i))
    rows = exact_dedup.deduplicate(docs).collect()
    assert len(rows) == len(odd_texts())
    for r in rows:
        keeper = min(groups[r.text_sha256])[3]
        assert (r.keep_id, r.group_size) == (keeper, len(groups[r.text_sha256])) and (r.doc_id == keeper or not r.kept)
    assert Counter(r.text_sha256 for r in rows if r.kept) == dict.fromkeys(groups, 1)  # repeated rows included
    assert exact_dedup.deduplicate(nothing).count() == 0


def test_history_removes_repeats_and_groups_the_rest(spark):
    old = spark.createDataFrame([(1, "a b"), (2, "ab")], "doc_id long, text string")
    new = spark.createDataFrame([(3, "ab"), (4, "new"), (5, "n ew"), (6, "other")], "doc_id long, text string")
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in exact_dedup.deduplicate(new, old).collect()}
    assert got == {3: (1, 2, False), 4: (5, 2, False), 5: (5, 2, True), 6: (6, 1, True)}


def test_perfect_hash_has_a_slot_for_each_digest():
    digests = np.frombuffer(b"".join(hashlib.sha256(str(i).encode()).digest() for i in range(5000)), np.uint8).reshape(-1, 32)
    sizes, bits = exact_dedup.perfect_hash(digests)
    assert sorted(exact_dedup.slots(digests, sizes, bits)) == list(range(5000)) and bits.sum() == 5000


def test_shards_follow_weights_and_move_little(spark):
    key, weights = spark.range(20_000), [1.0, 2.0, 0.0, 1.0]
    rows = key.select(sharding.rendezvous_shard(key["id"], weights).alias("a"),
                      sharding.rendezvous_shard(key["id"], [*weights, 1.0]).alias("b")).collect()
    counts = Counter(r.a for r in rows)
    assert set(counts) == {0, 1, 3} and abs(counts[1] / 20_000 - 0.5) < 0.02
    assert all(r.b in (r.a, 4) for r in rows) and abs(sum(r.b == 4 for r in rows) / 20_000 - 0.2) < 0.02


def test_mixture_meets_its_targets(spark, docs, nothing):
    rng = random.Random(5)
    rows = [(i, prose(i, rng.randint(1, 80)), rng.choice(["a", "a", "a", "a", "b", "c", None])) for i in range(600)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mixing.mixture(table, [3.0, 1.0, 2.0]).collect()
    sizes, taken, target = Counter(), Counter(), {}
    for r in got:
        sizes[r.source] += r.size
        taken[r.source] += r.size * r.copies
        target[r.source] = r.target
        assert r.size == len(WORD.findall(rows[r.doc_id][1])) and 0 <= r.copies <= 2
    weights, left, full = {"a": 3, "b": 1, "c": 2, None: 3}, 1.5 * sum(sizes.values()), {}
    while True:
        open_ = [s for s in weights if s not in full]
        share = {s: left * weights[s] / sum(weights[x] for x in open_) for s in open_}
        over = [s for s in open_ if share[s] > 2 * sizes[s]]
        if not over:
            break
        for s in over:
            full[s] = 2 * sizes[s]
            left -= full[s]
    for s, wanted in (share | full).items():
        assert abs(target[s] - wanted) < 1e-6 * wanted and abs(taken[s] - wanted) < 0.03 * wanted + 40
    assert mixing.mixture(docs, [1.0]).count() == len(odd_texts()) and mixing.repeated(nothing, [1.0]).count() == 0
    assert mixing.repeated(docs, [1.0]).columns == docs.columns


FORMATS = [("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"), ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
           ("card", r"[0-9]([\x20-]?[0-9])+"), ("phone", r"\+[0-9][\x20().0-9-]+[0-9]")]


def valid(kind, match):
    digits = re.sub("[^0-9]", "", match)
    if kind == "ip":
        return all(int(p) <= 255 for p in match.split("."))
    if kind == "card":
        odd = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(digits))]
        return 13 <= len(digits) <= 19 and sum(x - 9 * (x > 9) for x in odd) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def test_personal_data_formats_and_learned_contexts(spark, docs, nothing):
    rng = random.Random(3)
    noise = ["".join(rng.choice("ab1.2@+-_ (4)\U0001f600") for _ in range(60)) for _ in range(150)]
    table = docs.select("doc_id", "text").unionByName(spark.createDataFrame(list(enumerate(noise, 100)), "doc_id long, text string"))
    for r in pii.personal_data(table).join(table.dropDuplicates(["doc_id"]), "doc_id").collect():
        text = r.text or ""
        want = [(n, m.start(), m.end()) for n, (k, p) in enumerate(FORMATS) for m in re.finditer(p, text) if valid(k, m[0])]
        assert [tuple(s) for s in r.base] == want and set(r.base) <= set(r.spans)
    seeds = [(i, f"please write to u{i}@mail.example today") for i in range(8)] + [(9, "please write to user-12345 today")]
    found = pii.personal_data(spark.createDataFrame(seeds, "doc_id long, text string")).where("doc_id = 9").first()
    assert not found.base and [tuple(s) for s in found.spans] == [(0, 16, 26)]
    assert pii.personal_data(nothing).count() == 0


def test_learned_contexts_mark_words_and_spaced_numbers(spark):
    # made-up addresses and numbers
    names = ["anna", "ben", "carla", "dora", "emil", "frida", "gustav", "hanna"]
    rows = [(i, f"please write to {name}.smith@example.com today") for i, name in enumerate(names)]
    rows += [(20 + i, f"so call +49 30 123 45{i}7 now") for i in range(8)]
    rows += [(40, "please write to anna.smith(at)example.com today"), (41, "Well, so call 555 123 4567 now"), (42, "please write to")]
    got = {r.doc_id: r for r in pii.personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert not got[40].base and [tuple(s) for s in got[40].spans] == [(0, 16, 41)]
    assert not got[41].base and [tuple(s) for s in got[41].spans] == [(3, 14, 26)]
    assert all(got[i].base == got[i].spans for i, _ in rows if i not in (40, 41))


def test_packing_round_trip(docs, nothing):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer, own = Tokenizer.from_file(path), packing.ByteTokenizer(open(path, encoding="utf-8").read())
    for text in ["a  b", " a", "a ", "a\n b", "a \nb", "a  b", "it's <|endoftext|> x", "\U0001f600 é", "1 2\t3", "don't 'll"]:
        assert list(np.frombuffer(own.ids(text), "<u4")) == tokenizer.encode(text, add_special_tokens=False).ids
    rows = packing.packed(docs, path).collect()
    sequences, pieces = defaultdict(list), defaultdict(set)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
        pieces[r.doc_id].add((r.start, r.length, r.ids_crc32, r.doc_tokens))
    for parts in sequences.values():
        ends = np.cumsum([n for _, n in sorted(parts)])
        assert [o for o, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 2048
    for i, text in odd_texts():
        if i is not None:
            ids, at = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [1], "<u4"), 0
            for start, length, crc, total in sorted(pieces[i]):
                assert start == at and total == len(ids) and crc == zlib.crc32(ids[start:start + length].tobytes())
                at += length
            assert at == len(ids)
    assert packing.packed(nothing, path).count() == 0


def shingles(text):
    words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(text or "")]
    return {tuple(words)} if 0 < len(words) < 5 else {tuple(words[i:i + 5]) for i in range(len(words) - 4)}


def test_similar_documents_equal_brute_force(spark, docs, nothing):
    rng, rows = random.Random(8), []
    common = prose(99, 40).split(" ")
    for family in range(12):
        words = prose(family, rng.randint(6, 120)).split(" ")
        for _ in range(rng.randint(1, 12)):
            copy = [w if rng.random() > 0.02 else "other" + str(rng.random()) for w in words]
            rows.append((len(rows) + 100, " ".join(copy + (common if rng.random() < 0.4 else []))))
    rows += odd_texts()
    table = spark.createDataFrame(rows, "doc_id long, text string")
    sets, parent = [shingles(t) for _, t in rows], list(range(len(rows)))

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                parent[root(i)] = root(j)
    want, got = defaultdict(list), defaultdict(list)
    for i, (doc, _) in enumerate(rows):
        want[root(i)].append((str(doc), len(sets[i])))
    for r in ngram_join.similar_documents(table).collect():
        got[r.component].append((str(r.doc_id), r.n_shingles))
    assert sorted(map(sorted, got.values())) == sorted(map(sorted, want.values()))
    assert ngram_join.similar_documents(nothing).count() == 0


def test_language_of_held_out_texts(spark, docs, nothing):
    words = {"xx": vocabulary(11), "yy": vocabulary(12), "zz": vocabulary(13)}
    rows = [(i, prose(i, 40, words[lang]), lang) for i, lang in enumerate(list(words) * 60)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.fit(table.where("doc_id < 90"))
    held = table.where("doc_id >= 90")
    assert all(r.lang == r.x.lang and 0.5 <= r.x.score <= 1 for r in held.select("lang", language_id.predicted(held, model).alias("x")).collect())
    for r in docs.select("text", language_id.predicted(docs, model).alias("x")).collect():
        assert (r.x.lang == "und") == (not any(c.isalpha() for c in r.text or ""))
    assert language_id.fit(nothing) is None
    assert {r.x.lang for r in docs.select(language_id.predicted(docs, None).alias("x")).collect()} == {"und"}


def test_short_labelled_texts_teach_a_language(spark):
    words = {"xx": vocabulary(11), "yy": vocabulary(12)}
    rows = [(i, prose(i, 6 if lang == "yy" else 40, words[lang])[:100 if lang == "yy" else None], lang) for i, lang in enumerate(list(words) * 200)]
    table = spark.createDataFrame([*rows, (900, "12 34", "zz")], "doc_id long, text string, lang string")
    model = language_id.fit(table.where("doc_id >= 20"))
    assert model.languages == ["xx", "yy"]
    held = table.where("doc_id < 20")
    assert all(r.lang == r.x.lang for r in held.select("lang", language_id.predicted(held, model).alias("x")).collect())
    assert language_id.fit(table.where("lang = 'yy'")).languages == ["yy"]


def test_vowel_marks_count_as_letters(spark):
    rng = random.Random(6)
    # made-up Tamil words: every consonant carries a vowel mark or the dot
    words = ["".join(rng.choice("கசடதபறமனலவ") + rng.choice("ாிீுூெேை்") for _ in range(rng.randint(2, 5))) for _ in range(80)]
    table = spark.createDataFrame([(1, " ".join(words)), (2, " ".join("12345" for _ in words))], "doc_id long, text string")
    assert {r.doc_id: r.kept for r in quality.quality_verdicts(table).collect()} == {1: True, 2: False}


def test_near_copies_stage_keeps_documents_without_id(spark):
    texts = [(None, prose(51, 60)), (None, prose(52, 60)), (None, prose(53, 60)), (4, prose(53, 60)), (3, prose(53, 60)), (3, prose(54, 60))]
    table = spark.createDataFrame(texts, "doc_id long, text string")
    got = corpus_pipeline.without_near_copies(spark, table, "").collect()
    assert Counter(map(tuple, got)) == Counter(texts[:2] + texts[4:])


def test_quality_measures(docs, nothing):
    want = Counter()
    for i, text in odd_texts():
        text, words = text or "", WORD.findall(text or "")
        windows = Counter(zip(words, words[1:], words[2:]))
        covered = {k for j, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in (j, j + 1, j + 2)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        want[(i, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))] += 1
    rows = quality.quality_verdicts(docs).collect()
    assert Counter((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in rows) == want
    assert {r.doc_id for r in rows if r.kept} >= {1, 2, 3, 11} and not any(r.kept for r in rows if r.n_words < 50)
    assert quality.quality_verdicts(nothing).count() == 0


def test_repeated_passages_go_from_later_documents(spark, docs, nothing):
    passage = [prose(s, 15) for s in (21, 22, 23)]
    own = {i: [prose(100 * i + k, 12) for k in range(4)] for i in range(1, 5)}
    texts = {1: [own[1][0], *passage, *own[1][1:]], 2: [*own[2][:2], *passage, *own[2][2:]], 3: own[3] + passage[:1], 4: own[4]}
    table = spark.createDataFrame([(i, "\n".join(t)) for i, t in texts.items()], "doc_id long, text string")
    got = {r.doc_id: r for r in line_dedup.without_repeats(table).collect()}
    assert got[2].text == "\n".join(own[2]) and got[2].removed_lines == [2, 3, 4] and got[2].earlier_ids == [1]
    assert all(got[i].text == "\n".join(texts[i]) for i in (1, 3, 4))  # one shared line is too short a passage
    assert line_dedup.without_repeats(docs).count() == len(odd_texts()) and line_dedup.without_repeats(nothing).count() == 0


def test_passages_of_lines_known_from_elsewhere_and_moved_passages_go(spark):
    a, b, c, d = (prose(s, 18) for s in (31, 32, 33, 34))
    own = [prose(200 + i, 12) for i in range(6)]
    texts = {1: [own[0], a, own[1]], 2: [own[2], b, own[3]], 3: [a, b, own[4], c, d], 4: [c, d, own[5], a, b, own[0], a, b]}
    table = spark.createDataFrame([(i, "\n".join(t)) for i, t in texts.items()], "doc_id long, text string")
    got = {r.doc_id: r for r in line_dedup.without_repeats(table).collect()}
    assert all(got[i].text == "\n".join(texts[i]) for i in (1, 2, 3))  # 3 puts lines together that no document had so
    # own[0] and a stand together in 1, c d and a b in 3
    assert got[4].text == own[5] and got[4].earlier_ids == [1, 3]


def test_passages_inside_longer_lines_go(spark):
    passage, own = prose(41, 55), [prose(300 + i, 25) for i in range(6)]
    changed = passage.split(" ") + ["different"] + prose(42, 50).split(" ")
    texts = {1: f"{own[0]} {passage} {own[1]}", 2: f"{own[2]} {passage} {own[3]}\n{own[4]}",
             3: " ".join(changed), 4: " ".join(w if w != "different" else "other" for w in changed)}
    table = spark.createDataFrame([*texts.items(), (2, own[5])], "doc_id long, text string")
    got = {(r.doc_id, r.text): r for r in line_dedup.without_repeats(table).collect()}
    assert set(got) == {(1, texts[1]), (2, f"{own[2]} {own[3]}\n{own[4]}"), (2, own[5]), (3, "different " + prose(42, 50)), (4, "other")}
    assert got[(2, f"{own[2]} {own[3]}\n{own[4]}")].removed_lines == [0]


def test_a_passage_goes_when_short_lines_around_it_changed_places(spark):
    passage, a, b = prose(61, 60), prose(62, 5), prose(63, 5)
    table = spark.createDataFrame([(1, "\n".join([a, b, passage])), (2, "\n".join([passage, a, b]))], "doc_id long, text string")
    assert {r.doc_id: r.text for r in line_dedup.without_repeats(table).collect()} == {1: "\n".join([a, b, passage]), 2: f"{a}\n{b}"}


def test_patience_alignment_is_a_common_subsequence():
    rng = random.Random(4)
    for _ in range(300):
        a, b = ([rng.randint(0, 12) for _ in range(rng.randint(0, 14))] for _ in range(2))
        pairs = line_dedup.patience_matches(a, b)
        assert all(a[i] == b[j] for i, j in pairs)
        assert all(x[0] < y[0] and x[1] < y[1] for x, y in zip(pairs, pairs[1:]))
        assert len(line_dedup.patience_matches(a, a)) == len(a)


def test_only_aligned_passages_are_cut(monkeypatch, spark):
    passage = prose(71, 60)
    table = spark.createDataFrame([(1, prose(72, 50) + "\n" + passage), (2, passage + "\n" + prose(73, 50))], "doc_id long, text string")
    assert {r.doc_id: r.text for r in line_dedup.without_repeats(table).collect()}[2] == prose(73, 50)
    later, earlier = (line_dedup.read_words(r.text.encode(), 30) for r in table.orderBy("doc_id", ascending=False).collect())
    assert line_dedup.common_passages(later, earlier, 30) == [(0, 60)]
    monkeypatch.setattr(line_dedup, "patience_matches", lambda a, b: [])
    assert line_dedup.common_passages(later, earlier, 30) == []


def test_copies_and_clashing_columns(spark):
    text = prose(74, 40) + "\n \n" + prose(75, 5)
    rows = [(i, t, i, i, i, i) for i, t in enumerate([text, text, "short text", "short text", text])]
    table = spark.createDataFrame(rows, "doc_id long, text string, removed_lines int, _id int, id int, copy int")
    got = {r.doc_id: r for r in line_dedup.without_repeats(table).collect()}
    assert [got[i].text for i in range(5)] == [text, " ", "short text", "short text", " "]
    assert got[1].removed_lines == [0, 2] and got[4].earlier_ids == [0] and got[3].earlier_ids == [] and got[4]._id == 4
    plain = line_dedup.without_repeats(table, report=False)
    assert plain.columns == table.columns and {r.removed_lines for r in plain.collect()} == set(range(5))
    assert mixing.repeated(table.withColumn("source", F.lit("s")), [1.0]).columns == [*table.columns, "source"]


def test_texts_are_not_shuffled_to_their_few_marks(spark):
    # addresses made up for this test
    table = spark.createDataFrame([(i, f"write to user{i}@example.org today") for i in range(5)], "doc_id long, text string")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = pii.personal_data(table)._jdf.queryExecution().sparkPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert plan.count("SortMergeJoin") == 1 and plan.count("BroadcastHashJoin") == 1


def test_common_words_are_never_personal_data(spark):
    rng, words, rows, planted = random.Random(76), vocabulary(76, 200), [], set()
    for i in range(16_000):
        text = [rng.choice(words) for _ in range(20)]
        if i % 4 == 0:  # made-up addresses, some in a spelling that no format has
            name, odd = f"{rng.choice(words)}{i}", i % 80 == 0
            text[10:10] = ["write", "to", f"{name}(at)example.com" if odd else f"{name}@example.com", "today"]
            planted |= {i} if odd else set()
        rows.append((i, " ".join(text)))
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id for r in pii.personal_data(table).where("size(spans) > size(base)").collect()}
    assert found == planted
