"""Corpus operators against brute force and round trips, on small invented texts with odd rows."""

import base64
import gzip
import hashlib
import io
import itertools
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tidepool.llm import tokens
from tidepool.llm.huffman import canonical_codes, code_lengths, decode_ids, decoding_table, encode_ids, token_file_summary
from tidepool.llm.licenses import file_licenses
from tidepool.llm.packing import best_fit, pack, plan
from tidepool.llm.phrases import contamination
from tidepool.llm.pseudonyms import pseudonymize
from tidepool.llm.quality import quality_verdicts, text_statistics
from tidepool.llm.queries import license_texts, source_licenses, word_pieces
from tidepool.llm.simhash import close_pairs, golay_keys, near_duplicates, one_of_each_group, simhash
from tidepool.llm.urls import url_verdicts
from tidepool.llm.warc import archive_files, parsed, read_warc, records_in_range, write_warc
from tidepool.llm.wordpiece import PieceCounter, token_counts

DOCS = "doc_id bigint, text string, n_words string"  # the last column clashes with results
TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def sample_texts(n=60, seed=3):
    """Invented texts: prose of few words, repeats, symbols, copies, empty and null rows, one long text."""
    r = random.Random(seed)
    words = ["tide", "Pool", "été", "crab,", "rock.", "sea", "the", "of", "KELP", "sand!"]
    made = [" ".join(r.choice(words) for _ in range(r.randint(1, 60))) for _ in range(n)]
    made += [None, "", "  \n\t", "one", "a b c d e " * 6, "#$%& | <> *** line\nline\nline", "x" * 5000, "tide pool " * 3000]
    return made + made[:5]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "x") for i, t in enumerate(sample_texts())]
    return spark.createDataFrame([*rows, rows[0], (None, "no id at all", "x")], DOCS).repartition(3)


def test_text_statistics_match_a_plain_count(docs):
    for row in text_statistics(docs).join(docs.select("doc_id", "text"), "doc_id").collect():
        text = row["text"] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        seen, hit = {}, set()
        for i in range(len(words) - 4):
            seen.setdefault(tuple(words[i:i + 5]), []).append(i)
        for at in seen.values():
            if len(at) > 1:
                hit.update(k for i in at for k in range(i, i + 5))
        assert (row["n_words"], row["word_chars"], row["n_symbols"], row["n_dup_lines"], row["n_repeat_words"]) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(hit))


def test_quality_cut_keeps_good_texts_and_drops_junk(spark):
    r = random.Random(5)
    word = lambda: "".join(r.choice("abcdefgh") for _ in range(6))
    prose = [(i, " ".join(word() for _ in range(40))) for i in range(400)]
    junk = [(i, " ".join(word() + "$$$" for _ in range(40))) for i in range(400, 440)]
    table = spark.createDataFrame(prose + junk, "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, int(i < 400)) for i in range(0, 440, 2)], "doc_id bigint, quality int")
    kept = {row["doc_id"] for row in quality_verdicts(table, labels).where("kept").collect()}
    assert len(kept & set(range(400))) >= 396 and len(kept & set(range(400, 440))) <= 2
    assert quality_verdicts(table, labels.where("false")).where("kept").count() == 440  # nothing to calibrate with
    assert quality_verdicts(table.where("false"), labels).count() == 0


def test_simhash_bits_are_majorities(spark, docs):
    for text in sample_texts(8):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        shingles = [" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
        hashes = [row[0] & (1 << 64) - 1 for row in
                  spark.createDataFrame([(s,) for s in shingles] or [("",)], "s string").select(F.xxhash64("s")).collect()]
        bits = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert simhash(text) == (bits if words else 0)


def test_golay_keys_are_shared_within_two_bits():
    r = random.Random(1)
    for _ in range(200):
        x = r.getrandbits(64)
        y = x ^ (1 << r.randrange(64)) ^ (1 << r.randrange(64))
        rows, keys = golay_keys(np.array([x, y], np.uint64).view(np.int64))
        assert set(keys[rows == 0]) & set(keys[rows == 1])


def test_close_pairs_connect_what_brute_force_connects(spark):
    r = random.Random(2)
    prints = {0, (1 << 64) - 1}
    for size in (1, 2, 40, 300):  # the largest groups go the way of crowded keys
        centre = r.getrandbits(64)
        prints |= {centre ^ (1 << r.randrange(64)) ^ (1 << r.randrange(64)) for _ in range(size)}
    values = np.array(sorted(prints), np.uint64).view(np.int64).tolist()
    found = close_pairs(spark.createDataFrame([(v,) for v in values], "fingerprint bigint")).collect()

    def groups(links):
        parent = {v: v for v in values}

        def top(v):
            while parent[v] != v:
                v = parent[v]
            return v
        for a, b in links:
            parent[top(a)] = top(b)
        return {frozenset(v for v in values if top(v) == t) for t in map(top, values)}

    close = [(a, b) for a, b in itertools.combinations(values, 2) if ((a ^ b) & (1 << 64) - 1).bit_count() <= 2]
    assert all(((r["a"] ^ r["b"]) & (1 << 64) - 1).bit_count() <= 2 for r in found)
    assert groups([(r["a"], r["b"]) for r in found]) == groups(close)


def test_near_duplicates_keep_one_of_each_group(spark, docs):
    rows = near_duplicates(docs).collect()
    assert len(rows) == docs.count()
    groups = {r["component_id"] for r in rows}
    kept = one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.where("doc_id is not null").collect()) == sorted(groups - {None})
    assert kept.where("doc_id is null").count() == 1
    assert near_duplicates(docs.where("false")).count() == 0


def test_contamination_matches_a_plain_search(spark):
    r = random.Random(4)
    word = lambda: r.choice(["tide", "pool", "été", "crab", "x1", "sea", "Kelp", "the"])
    items = [(i, ", ".join(word() for _ in range(n))) for i, n in enumerate([0, 1, 5, 9, 10, 11, 25, 40])] + [(7, "a b"), (9, None)]
    texts = [" ".join(word() for _ in range(80)) for _ in range(20)]
    texts += [f"{texts[i]} {items[6][1]} {items[7][1][40:]} end" for i in range(5)] + [None, "", items[5][1], items[4][1].upper()]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(None, items[6][1], "x")], DOCS)
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    expected = {}
    for i, text in [*enumerate(texts), (None, items[6][1])]:
        words, hit, found = split(text), set(), set()
        for item, other in items:
            own = split(other)
            n = min(10, len(own))
            for a in range(len(own) - n + 1 if n else 0):
                for b in range(len(words) - n + 1):
                    if words[b:b + n] == own[a:a + n]:
                        hit.update(range(b, b + n))
                        found.add(str(item))
        expected[i] = (len(words), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit))
    table = spark.createDataFrame(items, "item_id bigint, text string")
    assert {r[0]: tuple(r[1:]) for r in contamination(docs, table).collect()} == expected
    assert {r[0]: tuple(r[1:-1]) for r in contamination(docs, table, with_near=True).collect()} == expected
    assert not contamination(docs, table.where("false")).where("contaminated").count()
    assert contamination(docs.where("false"), table).count() == 0


def test_passages_with_changed_or_inserted_words_are_near_matches(spark):
    item = [f"w{i}" for i in range(40)]
    changed = ["other" if i % 8 == 7 else w for i, w in enumerate(item)]
    longer = [x for i, w in enumerate(item) for x in ([w, "more"] if i % 8 == 7 else [w])]
    texts = [["start", *changed, "end"], ["start", *longer, "end"], item, item[:6] + ["x"] * 30 + item[20:26], item[::-1], []]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id bigint, text string")
    items = spark.createDataFrame([(7, " ".join(item)), (8, "not in any text")], "item_id bigint, text string")
    found = {r["doc_id"]: (r["contaminated"], r["near_items"]) for r in contamination(docs, items, with_near=True).collect()}
    assert found == {0: (False, "7"), 1: (False, "7"), 2: (True, "7"), 3: (False, ""), 4: (False, ""), 5: (False, "")}


def test_near_matches_are_those_of_a_plain_search(spark):
    r = random.Random(8)
    split = lambda: [r.choice("abcdefgh") + str(r.randint(0, 9)) for _ in range(r.choice([1, 4, 12, 30]))]
    items, texts = [split() for _ in range(12)], []
    for _ in range(150):  # passages with some words changed, dropped or put in
        text = split()
        for w in r.choice(items):
            text += r.choice([[w]] * 12 + [["x"], [], [w, "y"]])
        texts.append(text + split())

    def near(item, text):
        for seed in range(-len(item), len(text)):
            same = [0 <= seed + k < len(text) and text[seed + k] == w for k, w in enumerate(item)]
            run = min(5, len(item))
            if any(all(same[k:k + run]) for k in range(len(item) - run + 1)):
                met = [w in text[max(0, seed + k - 3):max(0, seed + k + 4)] for k, w in enumerate(item)]
                size = min(20, len(item))
                if any(sum(met[k:k + size]) >= size - size * 3 // 20 for k in range(len(item))):
                    return True
        return False

    table = lambda rows, name: spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(rows)], f"{name} bigint, text string")
    got = {x["doc_id"]: x["near_items"] for x in contamination(table(texts, "doc_id"), table(items, "item_id"), with_near=True).collect()}
    want = {i: ",".join(sorted(str(k) for k, item in enumerate(items) if near(item, t))) for i, t in enumerate(texts)}
    assert got == want and 50 < sum(map(bool, want.values())) < 150


def test_pseudonyms_keep_formats_and_can_be_undone(spark):
    # invented numbers and addresses that belong to nobody
    rows = ["pay 4111 1111 1111 1111 now", "4111111111111112 fails its check digit", "call +1 (017) 555-7713.",
            "at 97.51.17.173, not 300.1.1.1", "born 2024-02-29, not 2023-02-29", "123-45-6789", None, "", "nothing",
            "a.b@mail.example.com and a.b@mail.example.com", "4111-1111-1111-1111", "4111111111111111 12 times"]
    df = spark.createDataFrame(list(enumerate(rows)), "doc_id bigint, text string")
    changed = pseudonymize(df, "k")
    new = {r["doc_id"]: r["text"] for r in changed.collect()}
    shape = lambda t: re.sub("[0-9]", "9", t) if t else t
    assert all(shape(new[i]) == shape(rows[i]) for i in (0, 1, 2, 4, 5, 6, 7, 8, 10, 11))
    assert {r["doc_id"]: r["n_replaced"] for r in changed.collect()} == {0: 1, 1: 0, 2: 1, 3: 1, 4: 1, 5: 1, 6: 0, 7: 0, 8: 0, 9: 2, 10: 1, 11: 1}
    assert new[1] == rows[1] and "300.1.1.1" in new[3] and new[4].endswith("not 2023-02-29")
    assert re.sub("[^0-9]", "", new[0]) == re.sub("[^0-9]", "", new[10]) == new[11].split()[0]  # equal values stay linked
    assert len(set(new[9].split(" and "))) == 1 and "a.b@" not in new[9]
    back = {r["doc_id"]: r["text"] for r in pseudonymize(changed, "k", undo=True).collect()}
    assert all(back[i] == rows[i] for i in range(len(rows)) if i != 9)


def test_pseudonyms_of_other_countries_and_long_secrets(spark):
    # invented numbers and secrets; the IBANs are the ones printed as examples of the format
    rows = ["+49 30 1234567 or +33 1 23 45 67 89", "on 31.12.1999, not 31.13.1999", "on 29/02/2024", "on 2024-02-29", "key " + "0a1b" * 40 + ".",
            "DE89 3704 0044 0532 0130 00 and GB29NWBK60161331926819", "DE88 3704 0044 0532 0130 00 fails", "+442079460958.", "29.02.2024"]
    df = spark.createDataFrame([(i, t, "mine") for i, t in enumerate(rows)], "doc_id bigint, text string, pseudonym_key string")
    changed = pseudonymize(df, "a key to hide", count="changes")
    got = changed.orderBy("doc_id").collect()
    new = [r["text"] for r in got]
    assert [r["changes"] for r in got] == [2, 1, 1, 1, 1, 2, 0, 1, 1] and {r["pseudonym_key"] for r in got} == {"mine"}
    assert new[0].startswith("+49 ") and " or +33 " in new[0] and new[7].startswith("+44") and new[1].endswith("not 31.13.1999")
    shape = lambda t: re.sub("[0-9]", "9", t)
    assert all(shape(a) == shape(b) for i, (a, b) in enumerate(zip(new, rows)) if i != 4)
    day, month, year = new[2][3:].split("/")
    assert new[3] == f"on {year}-{month}-{day}" and new[8] == f"{day}.{month}.{year}"  # a date stays linked in any form
    assert re.fullmatch(r"key [0-9a-f]{160}\.", new[4]) and new[4] != rows[4]
    for iban in new[5].split(" and "):
        iban = iban.replace(" ", "")
        assert int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97 == 1
    assert "a key to hide" not in changed._jdf.queryExecution().toString()
    back = pseudonymize(changed, "a key to hide", undo=True).orderBy("doc_id").collect()
    assert all(r["text"] == rows[i] for i, r in enumerate(back) if i != 4)


def test_plans_use_each_piece_once_and_are_tight():
    r = np.random.default_rng(1)
    for sizes in (r.integers(1, 4097, 5000), r.integers(2049, 4097, 500), r.integers(1300, 1500, 4000), np.array([4096])):
        lengths, counts = np.unique(sizes, return_counts=True)
        groups, used = plan(lengths, counts, 4096), {}
        for held, room, times in groups:
            assert room >= 0 and room + sum(s * k for s, k in held) == 4096
            for size, each in held:
                used[size] = used.get(size, 0) + each * times
        assert used == dict(zip(lengths.tolist(), counts.tolist()))
        assert sum(g[2] for g in groups) <= sum(g[2] for g in best_fit(lengths, counts, [], 4096))


def library_ids(text):
    from tokenizers import Tokenizer
    return Tokenizer.from_file(TOKENIZER).encode(text or "", add_special_tokens=False).ids


def test_encoder_remembers_late_words_without_their_marks(monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED", 40)
    words, known = [a + b for a in "bcdfghk" for b in "aeiouy"], {}
    encode = tokens.TextEncoder(tokens.Tokenizer.from_file(TOKENIZER), known).encode
    known.clear()
    # Made-up texts.
    for text in (", ".join(words), "", None, " \t\n", "Ky ky. KY?! ... (ky) don't 3rd-rate,  Élan! e\u0301. \u4e2d\u6587", "x" * 999):
        (first, ids, offsets), = encode(pa.array([text], pa.string()))
        assert (first, ids.tolist(), offsets.tolist()) == (0, library_ids(text), [0, len(ids)])
        if text and text.startswith("ba"):
            assert {w for w in known if w.strip(",")} == set(words)
        assert set(words[-9:]) <= set(known) and len(known) < 60
    texts = ["ba be", "", " bi. "]
    (_, ids, offsets), = encode(pa.array(["left out", *texts])[1:])
    assert [ids[a:b].tolist() for a, b in itertools.pairwise(offsets)] == [library_ids(t) for t in texts]


def test_packing_is_gapless_and_holds_the_tokens(spark, docs):
    rows = pack(docs, TOKENIZER, capacity=64, with_ids=True).toPandas()
    texts = dict(enumerate(sample_texts())) | {None: "no id at all"}
    for doc, own in rows[rows.doc_id.notna() & (rows.doc_id != 0)].groupby("doc_id"):
        own = own.sort_values("piece")
        assert own["ids"].explode().tolist() == [*library_ids(texts[int(doc)]), 1]
        assert (own["start"] == own["piece"] * 64).all() and (own["length"].iloc[:-1] == 64).all()
    for _, own in rows.sort_values("offset").groupby("sequence_id"):
        assert own["offset"].tolist() == [0, *own["length"].cumsum().tolist()[:-1]] and own["length"].sum() <= 64
    assert pack(docs.where("false"), TOKENIZER).count() == 0


def test_huffman_round_trip():
    r = np.random.default_rng(0)
    for n, kinds in ((0, 3), (1, 1), (255, 2), (256, 3), (257, 40), (50_000, 20_000)):
        ids = np.minimum(r.zipf(1.3, n) - 1, kinds - 1)
        lengths = code_lengths(np.bincount(ids, minlength=kinds))
        assert lengths.max(initial=0) <= 18 and sum(2.0 ** -int(x) for x in lengths if x) <= 1
        blocks, code = encode_ids(ids, lengths, canonical_codes(lengths))
        assert (decode_ids(blocks, code, n, decoding_table(lengths)) == ids).all()


def test_token_files_hold_all_documents_in_order(spark, docs):
    unique = docs.where("doc_id > 0")
    rows = token_file_summary(unique, TOKENIZER, 2).orderBy("doc_id").collect()
    start = 0
    for row, text in zip(rows, sample_texts()[1:], strict=True):
        ids = [*library_ids(text), 2]
        assert tuple(row)[1:] == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert token_file_summary(docs.where("false"), TOKENIZER, 2).count() == 0


@pytest.mark.parametrize("range_bytes", [300, 1 << 25])
def test_archives_are_read_whole_from_any_ranges(spark, scratch, range_bytes):
    pages = [(1, "http://a/\r\nX: y", "same"), (2, None, "same"), (3, "http://b", None), (4, "http://c", ""),
             (5, "http://d", "é" * 3000), (None, "http://e", "alone"), (6, "http://f", "".join(map(chr, range(1, 2000))))]
    write_warc(spark.createDataFrame(pages, "page_id bigint, url string, html string"), scratch).count()
    found = read_warc(archive_files(spark, "file://" + scratch), range_bytes, with_payload=True).collect()
    assert len(found) == len(pages)
    by_id = {r["page_id"]: r for r in found}
    for page_id, _, html in pages:
        raw, row = (html or "").encode(), by_id[page_id]
        other = {1: 2, 3: 4}.get(page_id)
        assert (row["record_type"], row["refers_to"]) == (("revisit", other) if other else ("response", None))
        assert row["payload_bytes"] == len(raw) and row["payload"] == (None if other else raw)
        assert row["payload_digest"] == base64.b32encode(hashlib.sha1(raw).digest()).decode()


def test_piece_counts_match_greedy_splitting(spark, docs):
    def greedy(word, first, later):
        at = n = 0
        while at < len(word):
            end = next((e for e in range(len(word), at, -1) if word[at:e] in (later if n else first)), None)
            if end is None:
                return 0
            at, n = end, n + 1
        return n

    r = random.Random(1)
    pieces = lambda: {"".join(r.choice("abc") for _ in range(r.randint(1, 5))) for _ in range(8)}
    for _ in range(60):
        first, later = pieces(), pieces()
        counter = PieceCounter(first, later)
        for _ in range(60):
            word = "".join(r.choice("abc") for _ in range(r.randint(1, 12)))
            assert counter[word] == greedy(word, first, later)
    first, later = {"t", "tide", "the", "o"}, {"i", "d", "e", "f"}
    for row in token_counts(docs, first, later).join(docs.select("doc_id", "text"), "doc_id").collect():
        counts = [greedy(w, first, later) for w in re.findall(r"[^\x20\x09-\x0D]+", row["text"] or "")]
        assert tuple(row)[1:4] == (len(counts), sum(c or 1 for c in counts), counts.count(0))


def test_words_without_a_first_piece_start_with_the_bare_mark():
    r = random.Random(6)
    pieces = lambda: {"".join(r.choice("ab_") for _ in range(r.randint(1, 4))) for _ in range(8)} | {"_"}
    for _ in range(60):
        real = pieces()
        counter = PieceCounter({p[1:] for p in real if p[0] == "_"}, real)
        for _ in range(60):
            word = "".join(r.choice("ab_") for _ in range(r.randint(1, 12)))
            left, n = "_" + word, 0
            while left and (fits := [p for p in real if left.startswith(p)]):
                left, n = left[len(max(fits, key=len)):], n + 1
            assert counter[word] == (0 if left else n)
    counter = PieceCounter(*word_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")))
    assert (counter["2024"], counter["ñ"], counter["the"]) == (5, 2, 1)


def test_long_words_are_counted_whole(spark):
    texts = spark.createDataFrame([(1, "ab" * 3000 + " ab"), (2, "ab" * 3000 + "x")], "doc_id bigint, text string")
    assert {tuple(r) for r in token_counts(texts, {"ab"}, {"a", "b"}).collect()} == {(1, 2, 6000, 0), (2, 1, 1, 1)}


def test_aliases_inherit_verdicts_and_allow_wins(spark):
    pages = [(1, "http://bad.net/x"), (2, "http://x.com/1"), (3, "http://x.com/2"), (4, "HTTP://Sub.Good.NET/en/a?b"),
             (5, "http://y.com/1"), (6, None), (7, "no scheme"), (8, "http://z.com"), (2, "http://x.com/1")]
    links = [("http://x.com/1", "http://mid.com/"), ("http://mid.com/", "http://bad.net/x"), ("http://y.com/1", "http://bad.net/y"),
             ("http://y.com/1", "HTTP://Sub.Good.NET/en/a?b"), ("http://z.com", None)]
    rules = [("net", "/", "block"), ("good.net", "/en/", "allow")]
    found = url_verdicts(spark.createDataFrame(pages, "page_id int, url string"),
                         spark.createDataFrame(links, "source string, target string"),
                         spark.createDataFrame(rules, "host string, path string, verdict string")).collect()
    assert len(found) == len(pages)
    got = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in found}
    assert got == {1: ("bad.net", "/x", "net/", "block"), 2: ("x.com", "/1", None, "block"), 3: ("x.com", "/2", None, "allow"),
                   4: ("sub.good.net", "/en/a", "good.net/en/", "allow"), 5: ("y.com", "/1", None, "allow"),
                   6: ("", "", None, "allow"), 7: ("", "", None, "allow"), 8: ("z.com", "", None, "allow")}


def test_archives_are_read_about_once():
    class Counted(io.BytesIO):
        total = 0

        def read(self, n=-1):
            got = super().read(n)
            self.total += len(got)
            return got

    r = random.Random(9)
    bodies = [b"WARC/1.0\r\nWARC-Type: response\r\n\r\n" + r.randbytes(r.choice([10, 2000, 70_000])) for _ in range(1500)]
    junk = b"\x1f\x8b\x08 no member "
    data = b"".join(gzip.compress(x) + junk * (i % 50 == 0) for i, x in enumerate(bodies))
    cuts = [*range(0, len(data), 8 << 20), len(data)]
    files = [Counted(data) for _ in cuts[1:]]
    assert [x for f, a, b in zip(files, cuts, cuts[1:]) for x in records_in_range(f, a, b)] == bodies
    assert sum(f.total for f in files) < 1.5 * len(data)


def test_headers_of_other_writers_are_read():
    # an invented record: names in lower case, no space after colons, a continued line, a byte that is not UTF-8
    data = (b"WARC/1.1\r\nwarc-type:response\r\nWARC-Target-URI:http://a.example/\xff\r\n x\r\ncontent-length:32\r\nodd line\r\n\r\n"
            b"HTTP/1.1 200 OK\r\ncontent-length: ?\r\n\r\nbody\r\n\r\n")
    got = parsed(data.replace(b":32", b":%d" % len(b"HTTP/1.1 200 OK\r\ncontent-length: ?\r\n\r\nbody")))
    assert (got["record_type"], got["url"], got["payload"], got["page_id"]) == ("response", "http://a.example/\ufffd x", b"body", None)


def test_files_inherit_the_nearest_directory_license(spark):
    templates = spark.createDataFrame([("MIT", "Released under the MIT License."), ("Zlib", "Subject to the zlib terms of use.")],
                                      "license string, text string")
    files = [("a/LICENSE", "Released under the MIT license"), ("a/b/COPYING.txt", "x\nsubject to the ZLIB terms of use"), ("a/x.c", "int x;"),
             ("a/b/c/y.c", None), ("a/b/z.c", "// Released under the MIT License.\nint z;"), ("q/w.c", ""), ("top.c", "the of use"), (None, "x")]
    found = file_licenses(spark.createDataFrame(files, "path string, text string"), templates).collect()
    assert {r["path"]: (r["license"], r["inherited_from"]) for r in found} == {
        "a/LICENSE": ("MIT", None), "a/b/COPYING.txt": ("Zlib", None), "a/x.c": ("MIT", "a"), "a/b/c/y.c": ("Zlib", "a/b"),
        "a/b/z.c": ("MIT", None), "q/w.c": (None, None), "top.c": (None, None), None: (None, None)}


def test_standard_texts_and_headers_are_recognised(spark):
    full = dict(license_texts())  # a licence's header comes before its full text
    header = {name: text for name, text in reversed(license_texts()) if len(text.split()) < 250}
    comment = lambda text: "".join(f" * {line}\n" for line in text.splitlines())
    code = "int tide(int pool) { return pool + 1; }\n" * 40
    files = [(f"{name}/LICENSE", "Copyright (c) 2020 Tide Pool\n\n" + text) for name, text in full.items()]
    files += [(f"{name}/x.c", "/* Tide tables.\n" + comment(header[name]) + " */\n" + code) for name in header]
    files += [("w/mit.py", "# Tide tables, written by the pool. Released under the\n# MIT License. See the docs for more.\n" + code),
              ("MIT/src/y.c", code), ("w/none.c", code)]
    found = {r["path"]: (r["license"], r["inherited_from"]) for r in
             source_licenses(spark, spark.createDataFrame(files, "path string, text string")).collect()}
    expected = {path: (path.split("/")[0], None) for path, _ in files}
    assert found == expected | {"w/mit.py": ("MIT", None), "MIT/src/y.c": ("MIT", "MIT"), "w/none.c": (None, None)}
