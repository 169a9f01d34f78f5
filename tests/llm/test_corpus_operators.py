"""Main texts, shared passages, shards, URL verdicts and token files on small made-up tables."""

import random
from zlib import compress, crc32

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rawflow.llm import html_text, id_coder, passages, sharding, token_files, url_filter


def test_main_text():
    page = """<html><head><title>T</title><style>p{}</style></head><body><nav><ul><li><a>Menu</a>
        </ul></nav><header>Site</header><div class="cookie-notice">We use cookies, a lot.</div>
        <article><h1>A &amp; B</h1><p><b>First  line,<br>still it.<p>Second&nbsp;<i>one</i>.</p>
        <script>var x = "</p>";</script><ul><li>item one, yes.<li>item two.</ul>
        <div class="comments"><p>I say: great article, thanks!</p></div></article>
        <aside>More</aside><form>Name <input></form><footer>&copy; me.</footer></body></html>"""
    assert html_text.extract(page) == "\n".join(
        ["A & B", "First line, still it.", "Second one.", "item one, yes.", "item two."])
    assert html_text.extract("") == "" and html_text.extract("<p>") == ""
    assert html_text.extract("just text &lt; here") == "just text < here"
    # without a marked article the thin paths go
    body = "".join(f"<p>{'A long sentence, with some marks in it. ' * 8}</p>" for _ in range(5))
    links = "<div><ul>" + "<li><a>x</a></li>" * 20 + "</ul></div>"
    assert html_text.extract(f"<body>{links}<div>{body}</div></body>").count("\n") == 4


def test_layout_names_keep_the_article():
    text = "<p>" + "A long sentence, with some marks in it. " * 8 + "</p>"
    body = "A long sentence, with some marks in it. " * 7 + "A long sentence, with some marks in it."
    for page in (f'<div class="content has-sidebar"><article>{text}</article></div>',
                 f'<div class="sidebar"><main>{text}</main></div>', f"<form>{text}</form>",
                 f'<div id="widget">{text}</div><div class="ad">Buy now, today.</div>'):
        assert html_text.extract(f"<body>{page}</body>") == body, page
    page = f"""<article><div class="entry-header"><h1>Title</h1></div>{text}
        <div class="comment-list"><article>{text * 3}</article></div></article>"""
    assert html_text.extract(page) == f"Title\n{body}"


def test_odd_declarations():
    # markup made up for the test
    for odd in ("<![foo[bar]]>", "<![if IE]>", "<![CDATA[x]]>", "<![", "<!x[", "<!DOCTYPE [<!ELEMENT", "<?php"):
        text = html_text.extract(f"<article><p>Clear water, every day.</p></article>{odd}")
        assert text.startswith("Clear water, every day."), odd


def test_deep_pages_take_no_longer_for_each_tag():
    depth = 50_000
    assert html_text.extract("<div>x" * depth) == "\n".join("x" * depth)
    assert html_text.extract("<div>" * depth + "y</b></i></div>" * depth) == "\n".join("y" * depth)


def test_comments_and_adverts_go():
    # a page made up for the test
    for name in ("user-comments", "comments-section", "post-comments", "ad-slot"):
        other = f'<div class="{name}"><p>I disagree, strongly, with every word, of this! Again.</p></div>'
        for page in (f"<article><p>Clear water.</p>{other}</article>",
                     f"<article><p>Clear water.</p></article>{other}"):
            assert html_text.extract(f'<body class="comments-open">{page}</body>') == "Clear water."


def test_short_blocks_of_an_article_stay():
    long = "".join(f"<p>{'Some words of text, ' * 50}</p>" for _ in range(11))
    items = "".join(f"<li>Flour {n} g</li>" for n in range(40))
    cells = "".join(f"<tr><td>{n}</td><td>{n * n}</td></tr>" for n in range(30))
    inner = f"{long}<ul>{items}</ul><table>{cells}</table>"
    for page in (f"<article>{inner}</article>", f"<div>{inner}</div>"):
        lines = html_text.extract(f"<body><div><ul><li>x</ul></div>{page}</body>").split("\n")
        assert len(lines) == 11 + 40 + 60 and "Flour 7 g" in lines and "841" in lines


def plain_passages(texts, least):
    """doc -> words inside runs of `least` words that another document has too."""
    runs = {}
    split = {d: t.split() for d, t in texts.items()}
    for d, w in split.items():
        for i in range(len(w) - least + 1):
            runs.setdefault(tuple(w[i:i + least]), set()).add(d)
    found = {}
    for d, w in split.items():
        hit = {j for i in range(len(w) - least + 1) if len(runs[tuple(w[i:i + least])]) > 1
               for j in range(i, i + least)}
        if hit:
            found[d] = hit
    return found


def test_shared_passages(spark):
    rng = random.Random(3)
    some = lambda n: [f"w{rng.randint(0, 5000)}" for _ in range(n)]
    shared = [some(n) for n in (50, 51, 60, 75, 140, 400, 49)]
    texts = {d: " ".join(some(rng.randint(0, 90)) + rng.choice(shared) + some(rng.randint(0, 90)))
             for d in range(60)}
    texts |= {100: " ".join(some(300)), 101: "", 102: " ".join(shared[6]), 103: texts[5]}
    rows = [*texts.items(), (None, texts[1]), (104, None), (100, texts[100])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: {j for p in r.passages for j in range(p.start, p.end)}
           for r in passages.repeated_passages(docs).collect()}
    assert got == plain_passages(texts, 50)


def test_shared_passages_with_crowded_starts(spark):
    rng = random.Random(4)
    some = lambda n: [f"w{rng.randint(0, 5000)}" for _ in range(n)]
    common, lines = some(30), some(60)
    # passages of two documents each that end in a sentence of all documents
    pairs = [some(20) for _ in range(60)]
    texts = {d: " ".join(some(30) + pairs[d % 60] + common + some(30)) for d in range(120)}
    texts |= {d: " ".join(some(9) + lines * 40 + some(9)) for d in (200, 201)}
    docs = spark.createDataFrame([*texts.items()], "doc_id long, text string")
    got = {r.doc_id: {j for p in r.passages for j in range(p.start, p.end)}
           for r in passages.repeated_passages(docs).collect()}
    assert got == plain_passages(texts, 50)


def test_shards_hold_every_row_once(spark, scratch):
    rows = [(i % 50 if i % 7 else None, "same" if i % 3 else None, i) for i in range(1000)]
    df = spark.createDataFrame(rows, "doc_id long, text string, shard long")
    for name, part in (("shuffled", df), ("none", df.limit(0))):
        sharding.write_shuffled(part, f"{scratch}/{name}", bucket_bytes=5000)
        got = sharding.read_shards(spark, f"{scratch}/{name}", 8).collect()
        assert sorted(r.record.shard for r in got) == sorted(r.shard for r in part.collect())
        for s in range(8 if got else 0):
            assert sorted(r.slot for r in got if r.shard == s) == [*range(125)]
    order = [r.record.shard for r in sorted(
        sharding.read_shards(spark, f"{scratch}/shuffled", 1).collect(), key=lambda r: r.slot)]
    near = sum(abs(a - b) < 20 for a, b in zip(order, order[1:]))
    assert near < 100  # neighbours stay together by chance only


def test_url_verdicts(spark):
    urls = ["https://WWW.Example.com/en/1?q=a://b", "http://a.example.com/en/", "http://x.com/",
            "http://x.com", "ftp://b.net/es/9#x", "nonsense", None, "http://casino-bets.org/en/1",
            "http://www.city-museum.org/en/1", "http://notcom/", "a\nb://É.Net/fr/", ""]
    pages = spark.createDataFrame([(i, u, "y") for i, u in enumerate(urls)],
                                  "page_id long, url string, features string")
    got = [tuple(r)[1:5] for r in url_filter.judge_urls(pages).orderBy("page_id").collect()]
    assert got == [
        ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        ("a.example.com", "/en/", "example.com/en/", "block"), ("x.com", "/", "com/", "allow"),
        ("x.com", "", None, got[3][3]), ("b.net", "/es/9", "net/es/", "block"),
        ("", "", None, "allow"), ("", "", None, "allow"), ("casino-bets.org", "/en/1", None, "block"),
        ("www.city-museum.org", "/en/1", None, "allow"), ("notcom", "/", None, got[9][3]),
        ("É.net", "/fr/", "net/fr/", "block"), ("", "", None, "allow")]


def test_url_classifier_on_sites_it_has_not_seen(spark):
    # made-up names; none is among the labelled sites
    blocked = """casino-win spam-farm adult-x casinoking megaslots pokerroom sportbets pornhubby cheap-viagra
        onlinepharmacy24 quickloans torrentking freeporn bestpoker clicktracker nudecams escortservice
        jackpotcity luckyslots replicabags keygens spamking lotterywin""".split()
    ordinary = """pillarcatholic trackandfield citylibrary stmarys-church runnersworld teachers-union
        localnews openstreets marathon sailing guitarlessons childrenshospital townhall geography
        philosophy woodwork opera bristolmuseum summerfestival essexcountry coastguard""".split()
    starts = ["", "www.", "m."]
    pages = spark.createDataFrame(
        [(i, f"https://{starts[i % 3]}{name}.org/de/{i}") for i, name in enumerate(blocked + ordinary)],
        "page_id long, url string")
    found = {r.page_id for r in url_filter.judge_urls(pages).where("verdict = 'block'").collect()}
    right = len([i for i in found if i < len(blocked)])
    assert right / len(found) >= 0.9 and right / len(blocked) >= 0.7


@pytest.mark.parametrize("ids", [[], [7], [0] * 9000, range(20000), [65535, 0, 65535] * 3000])
def test_packed_ids_come_back(ids):
    ids = np.array(list(ids), "u2")
    packed = id_coder.pack(ids)
    assert (id_coder.unpack(packed) == ids).all()
    if len(ids) > 100:
        harmed = bytearray(packed)  # corrupted on purpose
        harmed[-9] ^= 4
        with pytest.raises(ValueError, match="damaged"):
            id_coder.unpack(bytes(harmed))


def test_packed_ids_are_smaller_than_with_zlib():
    rng = random.Random(4)
    words = [[rng.randrange(50_000) for _ in range(rng.randint(1, 5))] for _ in range(3000)]
    ids = [i for _ in range(60_000) for i in words[int(3000 * rng.random() ** 3)]]
    ids = np.array(ids, "<u2")
    assert len(id_coder.pack(ids)) < len(compress(ids.tobytes()))


def test_words_of_neighbouring_texts_stay_apart():
    encoder = token_files.encoder(token_files.byte_file())
    texts = ["a\n\n", "b  ", "c", None, "", " \u00a0d \u3000e", "\n", " f\u2003 g", "x,y 'tis, <|endoftext|>. z"]
    want = [encoder.tokens.encode(t or "", add_special_tokens=False).ids for t in texts]
    assert [ids.tolist() for ids in encoder.encode(pa.array(texts))] == want


def test_token_files(spark, scratch):
    rng = random.Random(8)
    texts = [None, "", "  \n\n a  b\t c ", "x\x1c y\x85 z\x1f\x1f  q", "don't <|endoftext|> é 日本",
             "word " * 9000] + ["".join(rng.choices("ab Z1.'\n\t é\x1d", k=60)) for _ in range(200)]
    rows = [(i * 3, t, 1) for i, t in enumerate(texts)]
    rng.shuffle(rows)
    path = token_files.byte_file()
    token_files.write_tokens(spark.createDataFrame(rows, "doc_id long, text string, start int"),
                             scratch + "/tokens", path, chunk_ids=3000)
    got = token_files.read_tokens(spark, scratch + "/tokens").orderBy("doc_id").collect()
    tok, start = Tokenizer.from_file(path), 0
    for r, text in zip(got, texts, strict=True):
        want = np.array([*tok.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        assert (r.start, crc32(r.ids)) == (start, crc32(want)), text
        start += len(want)
