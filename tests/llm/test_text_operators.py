"""The per-text operators against plain versions written out for the test."""

import os
import random
import re
from hashlib import sha256

import pytest
from tokenizers import Tokenizer

from rawflow.llm import bpe, decontamination, quality, secret_scan

SPACE = re.compile(r"[^\x20\x09-\x0D]+")
# odd texts made up for the test
ODD = [None, "", " \n\t ", "one", "\x1c a\x85b c  d", "été É ﬁ ΣΑΣ İ",
       "a\n\na\n b\na", "x" * 5000, "tap water " * 3000, "<|endoftext|> it's<|startoftext|>x 12.5%",
       "🤖🏽 日本語 text\r\nline", "# * $ % & | < > ##", "a b c d e a b c d e f", "' '' ''' 's's"]


def test_quality_counts(spark):
    rng = random.Random(2)
    texts = ODD + [" ".join(rng.choices("abcd", k=rng.randint(1, 60))) for _ in range(80)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    got = {r.doc_id: r for r in quality.quality_rules(docs, labels).collect()}
    for i, text in enumerate(texts):
        text = text or ""
        words = SPACE.findall(text)
        runs = [tuple(words[k:k + 5]) for k in range(len(words) - 4)]
        inside = {k + j for k, run in enumerate(runs) if runs.count(run) > 1
                  for j in range(5)} if len(runs) < 1000 else set(range(len(words)))
        lines = [x for x in text.split("\n") if SPACE.search(x)]
        want = (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text),
                sum(x in lines[:k] for k, x in enumerate(lines)), len(inside))
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        assert r.base_failed == (want[0] < 10 or 100 * want[4] > 20 * want[0])
        assert r.probability is None and r.kept is not r.base_failed


def test_quality_model_on_held_out_rows(spark, sf01):
    docs = spark.read.parquet(sf01 + "/documents.parquet")
    labels = spark.read.parquet(sf01 + "/labels.parquet")
    trained = quality.quality_rules(docs, labels.where("doc_id % 2 = 0"))
    rest = trained.join(labels.where("doc_id % 2 = 1"), "doc_id").where("NOT base_failed").collect()
    good = [r.kept for r in rest if r.quality == 1]
    bad = [r.kept for r in rest if r.quality == 0]
    assert sum(good) > 0.98 * len(good)
    assert sum(bad) < 0.35 * len(bad)


def plain_leaks(text, items):
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    split = lambda t: word.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    words, hit, found = split(text), set(), set()
    for item, t in items:
        own = split(t)
        n = min(10, len(own))
        for k in range(len(own) - n + 1 if own else 0):
            for i in range(len(words) - n + 1):
                if words[i:i + n] == own[k:k + n]:
                    hit |= set(range(i, i + n))
                    found.add(str(item))
    return len(words), len(hit), sorted(found)


@pytest.mark.parametrize("block_words", [1, 10**6])
def test_benchmark_passages(spark, block_words):
    rng = random.Random(4)
    some = lambda n: " ".join(rng.choices(["a", "B", "é", "d-e", "9", "ü."], k=n))
    items = [(10, some(25)), (9, some(14)), (2, "B a é"), (3, "a a a a a a a a a a a a"), (4, ""),
             (5, None), (6, "...")]
    texts = ODD + [some(8) + " " + rng.choice(items)[1].__str__() + "! " + some(9)
                   for _ in range(30)] + ["a " * 30]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)],
                                 "doc_id long, text string, n_words int")
    bench = spark.createDataFrame(items, "item_id long, text string")
    marked = decontamination.mark_contaminated(docs, bench, block_words).collect()
    for r in marked:
        assert (r.leak.n_words, r.leak.n_hit, r.leak["items"]) == plain_leaks(r.text, items), r
    left = decontamination.drop_contaminated(docs, bench)
    assert left.columns == docs.columns
    assert left.count() == sum(r.leak.n_hit == 0 for r in marked) > 0


def test_secrets(spark):
    # credentials made up for the test
    texts = ["Password = 'hunter2hunter2' x", "token:secret: abcdefghij", "é AKIAABCDEFGHIJKL12 ",
             "AKIA12", "k " + "0a" * 16, "password is Xk9#vQ2!pLw7zR", "password is changeme2024",
             'api_key: "short"', None, "", "login: qwertyuiop12345", "pwd=Tr7%kq9Zs&1vBn"]
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)],
                                 "doc_id long, text string, n_chars int")
    got = [[tuple(s) for s in r.found] for r in docs.select(
        secret_scan.secrets_in("text").alias("found")).collect()]
    assert got == [[(0, 26, "assign")], [], [(2, 20, "access")], [], [(2, 34, "hex")],
                   [(12, 26, "value")], [], [], [], [], [], [(4, 18, "value")]]
    clean = secret_scan.redact(docs).orderBy("doc_id").collect()
    assert clean[0].text == "[secret]' x" and clean[0].n_chars == 11
    assert clean[5].text == "password is [secret]"
    assert [clean[i].text for i in (1, 3, 8, 9)] == [texts[i] for i in (1, 3, 8, 9)]
    assert clean[1].n_chars == 7


def cleaned(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [r.text for r in secret_scan.redact(docs).orderBy("doc_id").collect()]


def test_secrets_with_symbols_go_whole(spark):
    # credentials made up for the test
    assert secret_scan.find_secrets("password: Tr0ub4dor&3xyz!Q") == [
        (0, 19, "assign"), (10, 26, "value")]
    assert cleaned(spark, ["a password: Tr0ub4dor&3xyz!Q b"]) == ["a [secret] b"]


def test_secrets_behind_joined_names():
    # credentials made up for the test
    for name in ("DB_PWD", "DB_PASSWORD", "dbPassword", "smtp2pwd", "pwd"):
        for value in ("Tr7kq9Zs1vBn", "Xk3$9vLq!mm2"):
            text = f"{name}={value}"
            assert max(end for _, end, _ in secret_scan.find_secrets(text)) == len(text), text
    assert not secret_scan.find_secrets("weblogin: Xk3$9vLq!mm2")


def test_long_secrets_go_whole(spark):
    # credentials made up for the test
    token = "".join(random.Random(5).choices("abcdefghijkXYZ0123456789$&", k=600))
    assert cleaned(spark, [f"login: {token} b", f"credentials={token}", f"<p>pwd: {token}</p>"]) == [
        "login: [secret] b", "credentials=[secret]", "<p>pwd: [secret]</p>"]
    assert secret_scan.find_secrets("pwd: Xk9<vQ2!pLw7zR") == [(5, 19, "value")]
    assert not secret_scan.find_secrets("login: " + "=" * 300_000)


def test_plain_sentences_keep_their_words(spark):
    texts = ["The password is encrypted", "the secret is patience", "Login: required.",
             "The password is incorrect, try again", "his secret is simplicity itself",
             "Credentials: confidential", "The token is case-sensitive.",
             "The password is case-insensitive.", "login: support@example.com",
             "Token: https://example.com/docs", "login: 2024-05-01T10:00:00Z",
             "Das Passwort/password is erforderlich"]
    assert cleaned(spark, texts) == texts


def test_guess_cost_prefers_the_cheapest_parts():
    cost = secret_scan.guess_cost
    assert cost("password") < cost("passwordpassword") < cost("xkqvzjwypassword")
    assert cost("aaaaaaaaaaaa") < 4 and cost("qwertyuiop") < 5 and cost("2024-01-31") < 6
    assert cost("9fK!") == pytest.approx(1 + 1.41497 * 2 + 1.5185, abs=1e-3)
    assert cost("P4ssw0rd") < 4


def test_token_ids_match_the_library(spark):
    path = bpe.word_file()
    tok = Tokenizer.from_file(path)
    rng = random.Random(9)
    texts = ODD + ["".join(rng.choices("abcXYZ éß'1 .!\n\t<|>∑", k=80)) for _ in range(150)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    ids = docs.select("text", bpe.encode("text", path).alias("ids"))
    for r in ids.select("text", "ids", bpe.decode("ids", path).alias("back")).collect():
        want = tok.encode(r.text or "", add_special_tokens=False).ids
        assert r.ids == want, r.text
        assert r.back == tok.decode(want, skip_special_tokens=False)


def test_very_long_words_match_the_library():
    path = bpe.word_file()
    word = "".join(random.Random(3).choices("acgtethionrs", k=200_000))
    want = Tokenizer.from_file(path).encode(f"a {word} b", add_special_tokens=False).ids
    assert bpe.encoder(path).encode([f"a {word} b".encode()])[0].tolist() == want
