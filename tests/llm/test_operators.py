"""The corpus operators against plain versions, round trips and held-out rows.

All texts, chats, secrets and vectors here are made up for the tests.
"""

import base64
import collections
import hashlib
import itertools
import math
import os
import random
import re

import numpy as np
import pytest
import sentencepiece
import xxhash
from pyspark.sql import functions as F

from scrubjay.llm import (
    chat,
    decontamination,
    language,
    lm_score,
    near_duplicates,
    packing,
    queries,
    secret_scan,
    toxicity,
    vector_graph,
    warc,
)
from scrubjay.sources.storage import committed_versions, new_folder

WORDS = [a + b for a in ("ka", "lo", "mi", "tu", "re", "so") for b in ("n", "ra", "vel", "st", "do")]


def prose(seed: int, n: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def with_clashing_columns(df):
    """Columns named like those that operators use inside."""
    for name in ("row", "print", "group", "blob", "spans", "number", "host", "part"):
        df = df.withColumn(name, F.lit("x"))
    return df


@pytest.fixture(scope="module")
def docs(spark):
    base = prose(1, 300)
    rows = [(1, base), (2, base), (3, base.replace("kan", "KAN", 1)), (4, prose(2, 50)),
            (5, None), (6, ""), (7, "one"), (7, "one"), (8, "  \t\n"), (9, prose(3, 5000)),
            (None, prose(4, 30))]
    return spark.createDataFrame(rows, "doc_id bigint, text string")


# --- secrets

def plain_spans(text):
    found = []
    for m in re.finditer(secret_scan.BASE_RULES[0].pattern, text, re.A):
        if len(m[2]) >= 6:
            found.append((m.start(), 0, "assign", m.end()))
    for order, kind, pattern, least in ((1, "access", r"AKIA[A-Z0-9]+", 20),
                                        (2, "hex", r"[0-9a-f]+", 24)):
        found += [(m.start(), order, kind, m.end()) for m in re.finditer(pattern, text)
                  if len(m[0]) >= least]
    return sorted(found)


SECRETS = ["", None, "password=abc", "é Password : 'hunter2-hunter2' x", "AKIA" + "Z9" * 8,
           "secret: \"token\" = \"abcdefgh\"", "deadbeef" * 4 + " api_key=" + "0123456789ab" * 3,
           "token=abcdef " * 2500, "AKIA123 AKIA" + "Q" * 30]


def test_secret_spans_match_plain_search(spark):
    rows = with_clashing_columns(spark.createDataFrame(
        list(enumerate(SECRETS + SECRETS[:4])), "id bigint, text string"))
    found = secret_scan.find_secrets(rows, new_folder(spark, "ledger"))
    got = {r[0]: [tuple(s) for s in r[1]] for r in found.select("row.id", "spans").collect()}
    assert got == {i: plain_spans(t or "") for i, t in enumerate(SECRETS + SECRETS[:4])}


def ledger_rows(spark, ledger):
    return spark.read.parquet(*committed_versions(spark, ledger))


def test_ledger_scans_only_what_is_new(spark):
    ledger = new_folder(spark, "ledger")
    first = spark.createDataFrame([("a", "token=abcdefg"), ("b", "nothing")], "p string, text string")
    secret_scan.find_secrets(first, ledger).collect()
    more = first.union(spark.createDataFrame([("c", "token=abcdefg"), ("d", "new")], first.schema))
    assert [len(r.spans) for r in secret_scan.find_secrets(more, ledger).orderBy("row.p").collect()] \
        == [1, 0, 1, 0]
    assert ledger_rows(spark, ledger).count() == 3
    changed = (secret_scan.Rule("assign", "n[a-z]+", version=2), *secret_scan.RULES[1:])
    found = secret_scan.find_secrets(more, ledger, changed).orderBy("row.p").collect()
    assert [len(r.spans) for r in found] == [0, 1, 0, 1]
    assert ledger_rows(spark, ledger).filter(F.size("scanned") == 1).count() == 3


def test_ledger_survives_a_stopped_scan(spark):
    ledger = new_folder(spark, "ledger")
    texts = spark.createDataFrame([("token=abcdefg",)], "text string")
    with pytest.raises(Exception, match="stopped"):
        secret_scan.find_secrets(texts.withColumn("text", F.raise_error(F.lit("stopped"))), ledger)
    assert len(secret_scan.find_secrets(texts, ledger).first().spans) == 1
    assert secret_scan.find_secrets(texts.limit(0), new_folder(spark, "ledger")).count() == 0


def test_digest_of_document_secrets(spark, tmp_path):
    texts = [*SECRETS, "token=abcdef " * 40_000]
    spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").write.parquet(
        str(tmp_path / "documents.parquet"))
    for _ in range(2):  # from an empty ledger, then from a full one
        rows = {r.doc_id: r for r in queries.document_secrets(spark, str(tmp_path)).collect()}
        for i, text in enumerate(texts):
            spans = plain_spans(text or "")
            listed = ",".join(f"{kind}:{a}:{b}" for a, _, kind, b in spans)
            kinds = collections.Counter(s[2] for s in spans)
            assert tuple(rows[i]) == (i, kinds["assign"], kinds["access"], kinds["hex"],
                                      hashlib.sha256(listed.encode()).hexdigest(), listed)


def test_redaction_removes_overlapping_spans(spark):
    rows = spark.createDataFrame([("é token=" + "ab12" * 8 + " end",), ("clean",)], "text string")
    found = secret_scan.find_secrets(rows, new_folder(spark, "ledger"))
    clean = found.select(secret_scan.redacted(F.col("row.text"), F.col("spans"))).collect()
    assert {r[0] for r in clean} == {"é [secret] end", "clean"}


@pytest.mark.parametrize("ends", [True, False])
def test_private_keys_are_redacted_whole(spark, ends):
    """The keys are made up for the test."""
    label, body = "RSA PRIVATE KEY-----", "\n".join(["MIIB" + "Ab1/" * 15] * 20 + ["Qx=="])
    heads = ["\n", "\nProc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,0A1B\n\n"]
    end = f"\n-----END {label}" if ends else ""
    texts = [f"see -----BEGIN {label}{head}{body}{end}\n then - more" for head in heads]
    texts += [t.replace("\n", "\\n") for t in texts]
    rows = spark.createDataFrame([(t,) for t in texts], "text string")
    found = secret_scan.find_secrets(rows, new_folder(spark, "ledger"))
    clean = found.select(secret_scan.redacted(F.col("row.text"), F.col("spans"))).collect()
    assert {r[0] for r in clean} == {"see [secret]\n then - more", "see [secret]\\n then - more"}


# --- near duplicates

def plain_print(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("text", ["", None, "a", "É B\x0bC d E", prose(5, 200), "x " * 40])
def test_fingerprint(text):
    assert near_duplicates.simhash(text, 4) % 2**64 == plain_print(text)


def test_masks_cover_every_choice_of_bits():
    masks = near_duplicates.covering_masks(list(range(64)), 3)
    assert all(any(not m & sum(1 << b for b in bits) for m in masks)
               for bits in itertools.combinations(range(64), 3))


@pytest.mark.parametrize("direct", [2, 4096])
def test_every_pair_within_radius_is_joined(spark, direct):
    """Small buckets and buckets filed again give the same groups as all comparisons."""
    draw = random.Random(7)
    prints = [draw.getrandbits(64) for _ in range(60)]
    prints += [p ^ sum(1 << b for b in draw.sample(range(64), draw.randint(1, 6)))
               for p in prints for _ in range(5)]
    prints = sorted({near_duplicates._signed(p) for p in prints})
    links = near_duplicates.similar_links(
        spark.createDataFrame([(p,) for p in prints], "print bigint"), 4, direct).collect()
    assert all(((a ^ b) % 2**64).bit_count() <= 4 for a, b in links)

    def groups(pairs):
        parent = {p: p for p in prints}

        def top(x):
            while parent[x] != x:
                x = parent[x]
            return x
        for a, b in pairs:
            parent[top(a)] = top(b)
        return {frozenset(g) for _, g in itertools.groupby(sorted(prints, key=top), top)}

    near = [(a, b) for a, b in itertools.combinations(prints, 2)
            if ((a ^ b) % 2**64).bit_count() <= 4]
    assert groups(links) == groups(near)


def test_groups_and_one_row_of_each(spark, docs):
    groups = {r.doc_id: r.component_id for r in near_duplicates.near_duplicate_groups(docs).collect()}
    assert (groups[2], groups[3], groups[4]) == (1, 1, 4)
    assert groups[6] == groups[8] == 5 and groups[7] == 7 and groups[None] is None
    kept = near_duplicates.one_per_group(with_clashing_columns(docs))
    ids = [r.doc_id for r in kept.collect()]
    assert collections.Counter(ids) == collections.Counter([1, 4, 5, 7, 9, None])
    assert "clash" not in kept.columns and set(docs.columns) < set(kept.columns)
    assert near_duplicates.one_per_group(docs.limit(0)).count() == 0


# --- benchmark passages

def test_passages_are_found_and_clean_texts_are_not():
    items = [(i, prose(100 + i, n)) for i, n in enumerate((12, 40, 41, 80, 3))] + [(9, None)]
    index = decontamination.Benchmark(items)
    for key, text in items[:4]:
        around = f"{prose(900, 70)} {text.upper()}! {prose(901, 20)}"
        assert [(m["item_id"], m["similarity"], m["first_word"]) for m in index.matches(around)] \
            == [(key, 1.0, 70)]
    words = items[3][1].split()
    words[40] = "changed"
    assert [m["item_id"] for m in index.matches(" ".join(words))] == [3]
    assert not index.matches(" ".join(words[:40])) and not index.matches(None)
    assert not index.matches(prose(902, 3000)) and not decontamination.Benchmark([]).matches("a")


def plain_best(text, item, width=5):
    """Best similarity of an item to any window of as many words, by word shingles."""
    runs = lambda w: collections.Counter(tuple(w[i:i + width]) for i in range(len(w) - width + 1))
    words, own = text.split(), item.split()
    asked = runs(own)
    return max(((runs(words[i:i + len(own)]) & asked).total()
                / (runs(words[i:i + len(own)]) | asked).total()
                for i in range(len(words) - len(own) + 1)), default=0)


def test_passages_match_a_plain_search():
    draw = random.Random(5)
    items = [(i, prose(200 + i, draw.randint(5, 60))) for i in range(40)]
    items.append((40, " ".join(["ka lo"] * 10)))
    index = decontamination.Benchmark(items)
    found = missed = 0
    for seed in range(100):
        words = draw.choice(items)[1].split()
        for _ in range(draw.randint(0, 4)):
            words[draw.randrange(len(words))] = draw.choice(WORDS)
        text = f"{prose(seed, 30)} {' '.join(words)} {prose(seed + 500, 30)}"
        got = {m["item_id"]: m["similarity"] for m in index.matches(text)}
        for key, item in items:
            best = plain_best(text, item)
            if key in got:
                assert got[key] == pytest.approx(best) and best >= 0.8
                found += 1
            else:
                missed += best >= 0.8
                assert best < 0.85
    assert found > 20 and missed <= 1


def test_items_shorter_than_a_shingle():
    index = decontamination.Benchmark([(1, "Mi tu?"), (2, "mi tu"), (3, "ka"), (4, "!"), (5, "so re lo mi")])
    found = lambda text: [(m["item_id"], m["first_word"], m["n_words"]) for m in index.matches(text)]
    assert found("lo mi, tu mi tu") == [(1, 1, 2), (2, 1, 2)]
    assert found("ka") == [(3, 0, 1)] and found("so re lo mi") == [(5, 0, 4)]
    assert found("mi lo tu kan") == found("") == found(None) == []


def test_benchmark_tables(spark):
    """Repeated rows, equal items, NULLs, clashing columns and empty tables."""
    item = prose(300, 20)
    benchmark = spark.createDataFrame([(1, item), (1, item), (2, item), (3, None)], "item_id long, text string")
    docs = with_clashing_columns(spark.createDataFrame(
        [(1, f"ka {item}"), (1, f"ka {item}"), (2, None), (3, ""), (None, item)], "doc_id long, text string"))
    find = lambda docs, items: docs.select(
        "*", decontamination.benchmark_matches(F.col("text"), items).alias("found"))
    rows = find(docs, benchmark).collect()
    assert [sorted(m.item_id for m in r.found) for r in rows] == [[1, 2], [1, 2], [], [], [1, 2]]
    assert all(not r.found for r in find(docs, benchmark.limit(0)).collect())
    assert find(docs.limit(0), benchmark).count() == 0


# --- packing

def test_boundaries_are_optimal():
    draw = np.random.default_rng(3)
    lengths, counts = np.sort(draw.choice(60, 9, replace=False)) + 1, draw.integers(1, 9, 9)

    def padding(bounds):
        return sum(c * (min(b for b in bounds if b >= n) - n) for n, c in zip(lengths, counts))
    least = min(padding((*some, lengths[-1])) for some in itertools.combinations(lengths[:-1], 3))
    assert padding(packing.bucket_boundaries(lengths, counts, 4)) == least


def test_batches_hold_every_token_once(spark, docs, monkeypatch):
    monkeypatch.setattr(packing, "SHARE", 3)
    tokens = F.size(F.split(F.coalesce("text", F.lit("")), " "))
    rows = packing.pack(docs, tokens, max_length=100, buckets=3, batch_tokens=400).toPandas()
    assert rows["length"].sum() == docs.select(F.sum(tokens + 1)).first()[0]
    assert (rows["length"] <= rows["padded_length"]).all()
    for (bound, _), bucket in rows.groupby(["padded_length", rows["padded_length"]]):
        sizes = bucket.groupby("batch").size().sort_index()
        assert (sizes.iloc[:-1] == max(1, 400 // bound)).all()
        assert not bucket.duplicated(["batch", "slot"]).any()
    assert packing.pack(docs.limit(0), tokens).count() == 0


def test_long_runs_are_counted():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as file:
        ranks = file.read()
    plain = packing._encoding(ranks, packing.SPLIT).encode_ordinary
    for blanks, after in itertools.product((" " * 1000, "\n " * 700, "\x85" * 3000, " " * 999), ("", "x", "\x1c")):
        text = f"ab{blanks}it's{blanks}{after}"
        assert packing.count_tokens(text, ranks) == len(plain(text))
    for sign in " \na":
        assert packing.count_tokens(sign * 5_000_000, ranks) >= 1_000_000


# --- language

def test_language_evidence(spark):
    north, south = "the wind and the shore of the north ", "el viento y la costa del sur que "
    rows = [(i, (north, south)[i % 2] * 3, ("en-GB", "es")[i % 2], f"h{i % 4}.example.net")
            for i in range(40)]
    rows += [(50, south, "en", None), (51, north, None, "new.example.org"), (52, None, "en", "h0"),
             (53, "", None, None), (54, "#### 1234 %%%%", "es", "h1.example.net")]
    table = with_clashing_columns(spark.createDataFrame(
        rows, "id int, text string, lang string, source string"))
    got = {r[0]: r[1] for r in language.identify(table).select("row.id", "language").collect()}
    assert all(got[i] == ("en", "es")[i % 2] for i in range(40))
    assert (got[50], got[51], got[52], got[53], got[54]) == ("es", "en", "und", "und", "und")
    assert language.identify(table.limit(0)).count() == 0
    alone = language.identify(table.withColumn("lang", F.lit(None).cast("string")))
    assert {r.language for r in alone.collect()} == {"und"}


def test_undeclared_pages_get_their_language(spark, sf001):
    pages = language.page_evidence(spark.read.parquet(f"{sf001}/pages.parquet"))
    half = pages.withColumn("known", F.col("lang")).withColumn(
        "lang", F.when(F.col("page_id") % 2 == 0, F.col("lang")))
    hidden = language.identify(half).filter("row.lang IS NULL").select("row.known", "language")
    assert hidden.filter("known = language").count() >= 0.95 * hidden.count() > 0


# --- toxicity

def test_disguised_words_are_restored(spark):
    text = " ".join(["stupid trash moron idiot little water letter see"] * 50)
    counts = toxicity.letter_counts(spark.createDataFrame([(text,), (None,)], "text string"), "text")
    restorer = toxicity.Restorer(*counts)
    for disguised, word in {"1d10t": "idiot", "$tup1d": "stupid", "moooron": "moron",
                            "tr@sh!": "trash", "i d i o t": "idiot"}.items():
        assert word in restorer.words(f"see {disguised} water"), disguised
    assert restorer.words("Letter, see") == {"letter", "see"} and restorer.words(None) == set()


def test_long_disguises_are_restored_to_their_end(spark):
    text = " ".join(["stupid trash moron idiot little water letter see"] * 50)
    restorer = toxicity.Restorer(*toxicity.letter_counts(
        spark.createDataFrame([(text,)], "text string"), "text"))
    assert "moron" in restorer.words(" ".join("littlewater" * 30 + "moron"))
    for joint in "._":
        assert "idiot" in restorer.words(f"w@ter{joint}" * 60 + "1d10t")


def test_look_alikes_in_gaps_at_the_ends_and_doubled_letters(spark):
    text = "stupid trash moron idiot little water letter see rap crap"
    restorer = toxicity.Restorer(*toxicity.letter_counts(
        spark.createDataFrame([(text,)] * 50, "text string"), "text"))
    for disguised, word in {"1 d 1 0 t": "idiot", "!diot": "idiot", "(!diot)": "idiot",
                            "iddiot": "idiot", "moronn!": "moron", "ssttupid": "stupid"}.items():
        assert word in restorer.words(f"see {disguised} water"), disguised
    assert restorer.words("Letter (rap), see!") == {"letter", "rap", "see"}


def test_held_out_toxicity(spark, data_root):
    tables = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    rows = queries.document_toxicity(spark, tables).join(labels, "doc_id").filter(
        "held_out AND toxic IS NOT NULL").groupBy("toxic", "predicted").count().collect()
    count = collections.Counter({(r[0], r[1]): r[2] for r in rows})
    assert count[1, 1] >= 0.85 * (count[1, 1] + count[1, 0])
    assert count[0, 1] <= 0.02 * (count[0, 1] + count[0, 0])


def test_toxicity_without_labels(spark, docs):
    labels = spark.createDataFrame([], "doc_id bigint, toxic int")
    scored = docs.select(toxicity.score_toxicity(docs, labels).alias("s")).collect()
    assert len(scored) == docs.count() and max(r.s for r in scored) < 1e-9


# --- WARC

def test_archives_give_pages_back(spark):
    html = [None, "", "<p>é</p>" * 9000, "same", "same", "same", "\x1f\x8b\x08 \r\n\r\n WARC/1.1"]
    pages = spark.createDataFrame([(i, f"http://a/{i} é%41\n", h) for i, h in enumerate(html)]
                                  + [(5, "u", "same"), (None, None, "lost")],
                                  "page_id bigint, url string, html string")
    archives = warc.write_archives(pages, new_folder(spark, "warc"))
    for size in (97, 32 << 20):
        rows = warc.read_archives(archives, range_bytes=size).collect()
        assert len(rows) == len(html) + 2
        by_id = {r.record_id: r for r in rows}
        for i, h in enumerate(html):
            r, payload = by_id[str(i)], (h or "").encode()
            assert (r.payload_bytes, r.target_uri.split("/")[-1][0]) == (len(payload), str(i)) \
                or i == 5
            assert r.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
            first = html.index(h) if h else 0
            assert r.refers_to == (None if i == first else str(first))
            assert r.payload == (payload if i == first else None)
        assert by_id[None].target_uri is None and by_id["2"].target_uri == "http://a/2 é%41\n"
    assert warc.read_archives(warc.write_archives(pages.limit(0), new_folder(spark, "w"))).count() == 0


# --- chats

def plain_repair(roles):
    """Least cost over all labels, merges and inserted turns, tried one by one."""
    def cost(at, left):
        if not left:
            return chat.CLOSING[at]
        best = math.inf
        for to in (1, 2, 3):
            label = 0 if to == left[0] else chat.RELABEL if left[0] else chat.NAME
            if to in chat.NEXT[at]:
                best = min(best, label + cost(to, left[1:]))
            if to == at:
                best = min(best, label + chat.MERGE + cost(to, left[1:]))
            for mid in chat.NEXT[at]:
                if to in chat.NEXT[mid]:
                    best = min(best, label + chat.INSERT + cost(to, left[1:]))
        return best
    return cost(0, roles)


def test_repair_is_the_cheapest():
    for roles in itertools.product(range(4), repeat=4):
        assert chat.repaired(list(roles), 0, None)[0] == plain_repair(list(roles))


def chat_texts(found):
    """Per chat, its rendered text and the cost of its repair."""
    found = found.toPandas().dropna(subset="conv_id").sort_values(["conv_id", "part", "place"])
    return {int(c): ("".join(g["rendered"]), g["cost"].sum()) for c, g in found.groupby("conv_id")}


def test_chats_of_one_and_many_parts_agree(spark):
    names = ["user", "user", "assistant", None, "system", "assistant", "tool", "user"]
    rows = [(c, t, names[(t * c) % 8], f"t{t}") for c in range(1, 6) for t in range(9)]
    turns = with_clashing_columns(spark.createDataFrame(
        rows + rows[:3] + [(None, 0, "user", None), (None, 0, "user", None), (None, 1, None, "x")],
        "conv_id bigint, turn bigint, role string, text string"))
    found = chat.format_chats(turns)
    assert found.filter("conv_id IS NULL").count() == 3 and found.count() == len(rows) + 3
    one, many = chat_texts(found), chat_texts(chat.format_chats(turns, part=2))
    assert {c: cost for c, (_, cost) in one.items()} == {c: cost for c, (_, cost) in many.items()}
    for c in range(1, 6):
        assert one[c][1] == plain_repair([chat._role(names[(t * c) % 8]) for t in range(9)])
    legal = re.compile(r"(system )?(user assistant )+")
    for text, _ in [*one.values(), *many.values()]:
        assert legal.fullmatch("".join(r + " " for r in re.findall(r"<\|(?!end)(\w+)\|>", text)))
        assert re.findall(r"^t\d", text, re.M) == [f"t{t}" for t in range(9)]
    assert chat.format_chats(turns.limit(0)).count() == 0


def test_turns_without_numbers_stay_in_order(spark):
    said = ["yes", "ok", "yes", "no"] * 3
    rows = [(1, None, "user", t) for t in said] + [(1, 5, "assistant", "end")] * 2
    turns = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    for part in (chat.PART, 3):
        text, _ = chat_texts(chat.format_chats(turns, part=part))[1]
        assert re.findall(r"yes|ok|no|end(?!\|)", text) == [*said, "end"]


def test_a_long_text_in_a_chat(spark):
    rows = [(1, 0, "user", "word " * 1_000_000)]
    text, _ = chat_texts(chat.format_chats(spark.createDataFrame(
        rows, "conv_id bigint, turn bigint, role string, text string")))[1]
    assert text == f"<|user|>\n{'word ' * 1_000_000}<|end|>\n<|assistant|>\n<|end|>\n"


# --- language model

def test_lattice_sums_all_cuts():
    pieces = {p: 0.07 for p in ("▁", "a", "b", "ab", "ba", "aba", "▁a", "▁ab")} | {
        f"<0x{b:02X}>": 0.001 for b in range(256)}

    def total(rest):
        if not rest:
            return 1.0
        ways = sum(pieces[rest[:n]] * total(rest[n:]) for n in range(1, min(3, len(rest)) + 1)
                       if rest[:n] in pieces)
        return ways or math.prod([0.001] * len(rest[0].encode())) * total(rest[1:])
    for word in ("a", "abab", "abéba", ""):
        assert lm_score.log_probability(word, pieces, 3) == pytest.approx(math.log10(total("▁" + word)))
    assert lm_score.log_probability("ab" * 3000, pieces, 3) < -1000


@pytest.mark.parametrize("frequent", [2, 200_000])
def test_document_scores(spark, docs, frequent):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    assert sentencepiece.SentencePieceProcessor(model_proto=model).get_piece_size() > 0
    trains = F.col("doc_id") != 4
    rows = lm_score.score_documents(docs, trains, model, frequent=frequent).collect()
    seen, texts = collections.Counter(), []
    for doc_id, text in docs.collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower()) + [None]
        texts.append((doc_id, words))
        if doc_id != 4:
            seen.update(words)
    size = seen.total() + len(seen) + 1
    want = sorted((d or 0, len(w), sum(seen[x] > 0 for x in w), seen.total(),
                   round(sum(math.log10((seen[x] + 1) / size) for x in w), 6)) for d, w in texts)
    assert want == sorted((r.doc_id or 0, r.n_tokens, r.n_known, r.train_tokens,
                           round(r.base_score, 6)) for r in rows)
    assert all(math.isfinite(r.score) and r.score < 0 for r in rows)


# --- vectors

def test_nearest_vectors(spark):
    draw = np.random.default_rng(5)
    made = draw.normal(size=(600, 12)).round(3) * draw.uniform(0.5, 2, (600, 1))
    made[100:160] = made[100]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(made)]
    odd = [(1000, None), (1020, [0.0] * 12), (1040, [math.nan] * 12), (1060, [None, 1.0]),
           (1080, [1.0, 2.0]), rows[0]]
    table = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>")
    got = vector_graph.nearest(table, F.col("vec_id") % 20 == 0, shard_rows=250).toPandas()
    found = 0
    for i in range(0, 600, 20):
        score = made @ made[i]
        best = [j for j in np.lexsort((np.arange(600), -score.round(9))) if j != i][:20]
        mine = got[got.query_id == i].sort_values("rank")
        assert mine["rank"].tolist() == list(range(1, 21))
        assert np.allclose(mine["score"], score[mine["vec_id"]])
        found += len(set(best) & set(mine["vec_id"]))
    assert found >= 0.9 * 30 * 20
    assert set(got.query_id) == set(range(0, 600, 20))


@pytest.mark.parametrize("spread", [0.0, 0.3, 0.8])
def test_recall_with_unequal_lengths(spark, spread):
    draw = np.random.default_rng(8)
    made = draw.normal(size=(6000, 48)) * np.exp(draw.normal(size=(6000, 1)) * spread)
    table = with_clashing_columns(spark.createDataFrame(
        [(i, v.tolist()) for i, v in enumerate(made)], "vec_id bigint, embedding array<double>"))
    got = vector_graph.nearest(table, F.col("vec_id") % 100 == 0).toPandas().groupby("query_id")["vec_id"]
    found = 0
    for i, ids in got:
        score = made @ made[i]
        score[i] = -np.inf
        found += len(set(np.argsort(-score)[:20]) & set(ids))
    assert found >= 0.9 * 60 * 20
    assert vector_graph.nearest(table.limit(0), F.lit(True)).count() == 0


def test_many_neighbours_are_found(spark):
    made = np.random.default_rng(6).normal(size=(400, 12))
    table = spark.createDataFrame([(i, [float(x) for x in v]) for i, v in enumerate(made)],
                                  "vec_id bigint, embedding array<double>")
    got = vector_graph.nearest(table, F.col("vec_id") < 3, k=150).groupBy("query_id").count()
    assert {tuple(r) for r in got.collect()} == {(0, 150), (1, 150), (2, 150)}
