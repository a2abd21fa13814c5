"""Token ids, token files, web archives and URLs on small made-up rows."""

from __future__ import annotations

import gzip
import io
import os
import random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from tokenizers import Tokenizer

from recordwatch.llm import byte_bpe, token_files, url_filter, web_archives
from recordwatch.sources.stages import new_folder

ODD = [(1, "It's  odd\n\n text, 123 ünï 。"), (2, None), (3, ""), (4, " \n "), (5, "ab" * 30_000), (7, "The end."), (6, "The end."), (6, "The end.")]


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.read_ranks(byte_bpe.default_ranks())


def test_byte_bpe_equals_tiktoken(spark, ranks):
    known = tiktoken.Encoding("same", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    bpe = byte_bpe.ByteBpe(ranks)
    draw = random.Random(1)
    parts = [" ", "  ", "\n", "\x1c", "\u3000", "a", "The", "'s", "'", "é", "1", "!", "\r\n", "strange", "字"]
    for _ in range(3000):
        text = "".join(draw.choice(parts) for _ in range(draw.randint(0, 12)))
        ids = bpe.encode(text)
        assert np.frombuffer(ids, "<u4").tolist() == known.encode_ordinary(text)
        assert bpe.decode(ids) == text.encode()
    docs = spark.createDataFrame(ODD, "doc_id long, text string")
    rows = byte_bpe.decode(byte_bpe.encode(docs, bpe), bpe).collect()
    assert sorted((r.doc_id, bytes(r.decoded).decode()) for r in rows) == sorted((i, t or "") for i, t in ODD)


def test_perfect_hash_is_minimal():
    tokens = {str(i).encode(): i for i in range(5000)}
    table = byte_bpe.PerfectHash(tokens)
    assert len(table.slots) == 5000 and None not in table.slots
    assert all(table.get(t) == i for t, i in tokens.items()) and table.get(b"other") == -1


def test_token_files_round_trip(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    known = Tokenizer.from_file(path)
    docs = spark.createDataFrame([*ODD, (None, "no id")], "doc_id long, text string")
    rows = token_files.read_tokens(token_files.write_tokens(docs, path, new_folder(spark, "tokens"))).orderBy("start").collect()
    assert [r.doc_id for r in rows] == sorted(i for i, _ in ODD)
    texts, at = dict(ODD), 0
    for r in rows:
        assert r.start == at and np.frombuffer(r.ids, "<u4").tolist() == known.encode(texts[r.doc_id] or "", add_special_tokens=False).ids + [2]
        at += r.n_tokens
    empty = token_files.write_tokens(docs.limit(0), path, new_folder(spark, "tokens"))
    assert token_files.read_tokens(empty).collect() == []


def test_word_ids_equal_the_tokenizer_and_share_words():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    known, words = Tokenizer.from_file(path), token_files.WordIds(path)
    draw = random.Random(5)
    parts = [*" \n\t'.,!?;:#*$%&|<>_-[]^`~\\/(){}@\"éÉßÿ÷×жЙйёΣ字1²½\u0301\u0338\xa0\x85\x1c", "'s", "'t", "The", "over", "e\u0301"]
    texts = [t for t in ("".join(draw.choices(parts, k=draw.randint(0, 12))) for _ in range(5000)) if "<|" not in t]
    for some in (texts, ["a <|endoftext|> b."]):
        counts, ids = words.of(pa.array(some), 2)
        assert [i.tolist() for i in np.split(ids, np.cumsum(counts)[:-1])] == [known.encode(t, add_special_tokens=False).ids + [2] for t in some]
    # A word is learned once, whatever marks follow it.
    words = token_files.WordIds(path)
    words.of(pa.array(["Made made, made! made### über über;"]), 2)
    assert sorted(words.place) == ["!", "###", ",", ";", "made", "über"]


def test_damaged_token_file_is_noticed():
    ids = np.tile(np.arange(700, dtype=np.int32), 20)
    out = io.BytesIO()
    token_files.write_file(out, np.array([1]), np.array([len(ids)]), ids)
    data = bytearray(out.getvalue())
    assert (token_files.read_file(bytes(data))[2] == ids).all() and len(data) < 2 * len(ids)
    data[-2000] ^= 1
    with pytest.raises(ValueError):
        token_files.read_file(bytes(data))


def test_token_files_use_what_is_predictable():
    """Frequent ids and ids that follow each other take few bits, in any number of blocks."""
    draw = np.random.default_rng(3)
    for n in (0, 1, token_files.BLOCK, 5 * token_files.BLOCK + 7, 60 * token_files.BLOCK):
        frequent, following = np.minimum(draw.zipf(1.5, n), 65_535), np.arange(n) % 900 + 40_000
        sizes = []
        for ids in (frequent, following):
            out = io.BytesIO()
            token_files.write_file(out, np.array([1]), np.array([n]), ids.astype(np.int32))
            assert (token_files.read_file(out.getvalue())[2] == ids).all()
            sizes.append(8 * len(out.getvalue()))
    counts = np.unique(frequent, return_counts=True)[1]
    # Each different id takes 64 bits in the table of shares.
    assert sizes[0] < 64 * len(counts) - 1.15 * (counts * np.log2(counts / n)).sum()
    assert sizes[1] < 5 * n


def arc(version: int, records: list[tuple[str, bytes]]) -> bytes:
    """A made-up ARC file of one version."""
    rest = "" if version == 1 else "200 - - 0 f "
    about = f"{version} 0 made-up\n{' '.join(web_archives.ARC_FIELDS[str(version)])}\n\n".encode()
    out = f"filedesc://f 0.0.0.0 20010203 text/plain {rest}{len(about)}\n".encode() + about
    for url, block in records:
        out += f"{url} 192.0.2.1 20010203040506 text/html {rest}{len(block)}\n".encode() + block + b"\n"
    return out


def test_arc_to_warc(spark, tmp_path):
    http = b"HTTP/1.0 200 OK\r\nX-Place: %d\r\n\r\n%s"
    (tmp_path / "a.arc").write_bytes(arc(1, [("http://a/one two", http % (1, b"same")), ("http://a/2", http % (9, b"")), ("dns:a", b"192.0.2.1")]))
    (tmp_path / "b.arc.gz").write_bytes(gzip.compress(arc(2, [("http://b/1", http % (5, b"same")), ("http://b/2", http % (3, b"same\n\nmore\n"))])))
    paths = spark.createDataFrame([(str(tmp_path / n),) for n in ("a.arc", "b.arc.gz")], "path string")
    warcs = web_archives.convert(paths, f"{tmp_path}/warc", order_header="X-Place")
    rows = {r.url: r for r in web_archives.read_warc(warcs, "X-Place").collect()}
    assert {u: r.record_type for u, r in rows.items()} == {
        "http://a/one%20two": "revisit", "http://a/2": "response", "dns:a": "response", "http://b/1": "response", "http://b/2": "response",
    }
    assert rows["http://a/one%20two"].refers_to == rows["http://b/1"].record
    assert rows["http://b/1"].date == "2001-02-03T04:05:06Z" and rows["http://b/2"].payload_digest == web_archives.sha1(b"same\n\nmore\n")
    with pytest.raises(ValueError):
        list(web_archives.read_arc(io.BytesIO(arc(1, [("http://a/", b"whole")])[:-3])))


def test_url_rules_and_models(spark):
    urls = [
        "https://Shop.Example.com/en/1?x", "http://www.example.com/en/2#a", "http://a.com", "http://a.com/x", "http://b.net/es/1", "http://b.net/espresso",
        None, "no scheme", "http://xcom/en/", "http://example.com/english", "x://h://i/j",
    ]
    learned = [f"http://good{i}.com/reading/page{i}" for i in range(60)] + [f"http://bad{i}.net/fr/casino-win{i}" for i in range(60)]
    asked = [f"http://a{i}.org/reading/page{i}" for i in range(5)] + [f"http://a{i}.org/casino-win{i}" for i in range(5)]
    pages = spark.createDataFrame([*enumerate(urls + learned + asked), (0, urls[0])], "page_id long, url string")
    rows = {r.page_id: r for r in url_filter.judge_urls(pages).collect()}
    assert [rows[i].rule for i in range(11)] == ["example.com/en/", "www.example.com/en/", None, "com/", "net/es/", None, None, None, None, "com/", None]
    assert (rows[0].host, rows[0].path, rows[6].host, rows[7].path, rows[10].host) == ("shop.example.com", "/en/1", "", "", "h:")
    at = len(urls) + len(learned)
    assert [rows[at + i].verdict for i in range(10)] == ["allow"] * 5 + ["block"] * 5
    assert url_filter.judge_urls(pages.limit(0)).collect() == []
