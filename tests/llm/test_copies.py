import hashlib
import re
from collections import defaultdict

import numpy as np
import xxhash

from playscope.llm.chunks import WINDOW, chunk_ends, drop_chunks, remove_known_chunks
from playscope.llm.components import connected_components
from playscope.llm.exact import exact_duplicates, keep_rows
from playscope.llm.repeats import remove_repeats
from playscope.llm.simhash import bucket_links, covering_masks, fingerprint, near_duplicates
from playscope.llm.suffixes import permuted_common_prefixes, suffix_array
from tests.llm.conftest import ODD


def test_exact_duplicates_keep_the_longest_then_the_smallest_id(docs):
    got = exact_duplicates(docs(ODD)).collect()
    groups = defaultdict(list)
    for doc_id, text in ODD:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), doc_id is None, doc_id))
    want = {hashlib.sha256(text.encode()).hexdigest(): (min(rows)[2], len(rows)) for text, rows in groups.items()}
    assert len(got) == len(ODD)
    assert {r.text_sha256: (r.keep_id, r.group_size) for r in got} == want
    assert sorted(r.text_sha256 for r in got if r.kept) == sorted(want)  # one row of each, repeated rows included


def test_kept_rows_keep_their_columns(docs):
    table = docs(ODD)
    kept = keep_rows(table, exact_duplicates(table).where("kept"))
    assert kept.columns == table.columns
    assert kept.count() == exact_duplicates(table).where("kept").count()


def test_empty_tables(docs):
    empty = docs([])
    assert exact_duplicates(empty).count() == near_duplicates(empty).count() == 0
    assert remove_repeats(empty).count() == remove_known_chunks(empty).count() == 0


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 4]), 42) for i in range(max(1, len(words) - 3))]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_fingerprints_match_a_plain_count():
    rng = np.random.default_rng(2)
    texts = ["", " \n", "one", "One TWO three", "a b c d a b c d a b c d", "É x y z q",
             " ".join(rng.choice(["x", "yy", "zzz", "w"], 700))]
    assert [fingerprint(text.encode()) for text in texts] == [plain_fingerprint(text) for text in texts]


def test_masks_cover_every_pair_within_the_radius():
    masks, rng = covering_masks(4), np.random.default_rng(3)
    assert len(masks) == 31
    for _ in range(3000):
        difference = sum(1 << int(bit) for bit in rng.choice(64, rng.integers(1, 5), replace=False))
        assert np.any((masks & np.uint64(difference)) == 0)


def components(values, near):
    label = {value: value for value in values}
    for _ in values:
        for a in values:
            for b in values:
                if near(a, b):
                    label[a] = label[b] = min(label[a], label[b])
    return label


def test_bucket_links_connect_what_close_values_connect():
    rng = np.random.default_rng(4)
    values = sorted({int(v) for v in rng.integers(0, 1 << 12, 60)})
    links = bucket_links(np.array(values, np.uint64), 2)
    assert all((int(a) ^ int(b)).bit_count() <= 2 for a, b in links)
    pairs = {frozenset((int(a), int(b))) for a, b in links}
    assert (components(values, lambda a, b: frozenset((a, b)) in pairs)
            == components(values, lambda a, b: (a ^ b).bit_count() <= 2))


def test_near_duplicates_match_all_pairs(docs):
    rng = np.random.default_rng(5)
    words = [f"w{i}" for i in range(500)]
    texts = []
    for _ in range(12):
        base = list(rng.choice(words, 150))
        for _ in range(5):
            texts.append(" ".join(base))
            base[int(rng.integers(150))] = "edit"
    rows = [(i, text) for i, text in enumerate(texts)] + [(100, None), (101, " "), (102, "w1")]
    got = {r.doc_id: (int(r.fingerprint, 16), r.component_id) for r in near_duplicates(docs(rows)).collect()}
    value = {i: plain_fingerprint(text or "") for i, text in rows}
    want = components(sorted(value), lambda a, b: (value[a] ^ value[b]).bit_count() <= 4)
    assert got == {i: (value[i], want[i]) for i in value}


def test_components_of_a_chain_and_a_cycle(spark):
    links = [(i + 1, i) for i in range(40)] + [(100, 101), (101, 102), (102, 100), (7, 7)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in (100, 101, 102)}


def test_suffix_arrays_match_sorting():
    rng = np.random.default_rng(6)
    for trial in range(150):
        text = rng.integers(0, rng.integers(1, 5), rng.integers(1, 60)) * (300 if trial % 7 == 0 else 1)
        if trial % 5 == 0:
            text = np.tile(text[:3], 15)
        order = suffix_array(text)
        assert order.tolist() == sorted(range(len(text)), key=lambda i: text[i:].tolist())
        shared = permuted_common_prefixes(text, order)
        for before, at in zip(order, order[1:]):
            length = 0
            while max(before, at) + length < len(text) and text[before + length] == text[at + length]:
                length += 1
            assert shared[at] == length


def test_repeats_match_counting_every_string(docs):
    rng = np.random.default_rng(7)
    text = lambda n: "".join(rng.choice(list("abcdé \n"), n))
    shared, short = text(260), text(150)
    rows = [(1, text(300) + shared + text(50)), (2, shared[:230] + text(400)), (3, text(100) + short + text(100)),
            (4, text(90) + short + text(200)), (5, "ab" * 400), (6, "x" * 199), (7, "x" * 199), (8, None), (9, ""),
            (10, text(250)), (11, shared), (None, shared)]
    rows += [rows[9]]
    counts = defaultdict(int)
    for _, body in rows:
        body = (body or "").encode()
        for i in range(len(body) - 199):
            counts[body[i:i + 200]] += 1
    want = []
    for doc_id, body in rows:
        body = (body or "").encode()
        gone = np.zeros(len(body) + 1, bool)
        for i in range(len(body) - 199):
            if counts[body[i:i + 200]] > 1:
                gone[i:i + 200] = True
        kept = bytes(b for b, g in zip(body, gone) if not g)
        want.append((str(doc_id), len(body), len(body) - len(kept), int((np.diff(gone.astype(int)) == -1).sum()), kept))
    # Without room for arrays, with room for most of them, and with room for all.
    for array_bytes in (0, 700, 1 << 21):
        got = [(str(r.doc_id), r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept))
               for r in remove_repeats(docs(rows), array_bytes).collect()]
        assert sorted(got) == sorted(want)


def test_chunks_survive_insertions_and_never_split_characters():
    rng = np.random.default_rng(8)
    text = "".join(rng.choice(list("abcdefghéü ß"), 6000)).encode()
    ends = chunk_ends(text)
    assert ends[-1] == len(text) and all(text[i:j].decode() for i, j in zip([0, *ends], ends))
    moved = chunk_ends(b"inserted " + text)
    assert len({len(text) - e for e in ends} & {len(text) + 9 - e for e in moved}) > 0.9 * len(ends)
    assert drop_chunks(text, set())[0] == text


def test_later_passages_go_and_the_first_stays(docs):
    rng = np.random.default_rng(9)
    text = lambda n: " ".join("".join(rng.choice(list("abcdefgh"), 5)) for _ in range(n))
    passage = text(120)
    rows = [(1, text(80) + passage), (2, passage + text(80)), (3, text(100)), (4, None)]
    got = {r.doc_id: r for r in remove_known_chunks(docs(rows).coalesce(1)).collect()}
    assert got[1].n_removed + got[2].n_removed > 0.6 * len(passage)
    assert min(got[1].n_removed, got[2].n_removed) == got[3].n_removed == 0
    assert got[3].text == rows[2][1] and got[4].text == ""


def test_every_repeated_passage_goes_but_for_its_ends(docs):
    rng = np.random.default_rng(10)
    text = lambda n: " ".join("".join(rng.choice(list("abcdéfgh"), 3)) for _ in range(n))
    passages = [text(51) for _ in range(300)]
    rows = [(i, f"{text(30)} {passage} {text(30)}") for i, passage in enumerate(passages * 2)]
    got = {r.doc_id: r for r in remove_known_chunks(docs(rows).coalesce(1)).collect()}
    for i, passage in enumerate(passages):
        size = len(passage.encode())
        assert got[i].n_removed == 0
        # Bytes next to the passage may be equal by chance, too.
        assert size - 2 * WINDOW - 6 < got[300 + i].n_removed < size + 12
