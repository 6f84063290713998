"""Operators on single texts against plain Python versions of the same results."""

from __future__ import annotations

import hashlib
import os
import re
from collections import Counter

import pytest
import sentencepiece

from netpulse.llm import host_quality, multiset_hash, pii, token_counts

SPACE = r"[\x20\x09-\x0D]"
MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def measures(text: str | None) -> tuple:
    text = text or ""
    words = [w for w in re.split(SPACE, text) if w]
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    counts = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.sub(SPACE, "", line)]
    return (
        len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated)
    )


def test_document_measures_equal_plain_counts(docs, texts):
    found = {r["doc_id"]: r for r in host_quality.judge_documents(docs).collect()}
    assert found.keys() == texts.keys()
    for key, text in texts.items():
        expected = measures(text)
        assert tuple(found[key][m] for m in host_quality.MEASURES) == expected
        assert found[key]["base_failed"] == (expected[0] < 50 or 100 * expected[4] > 50 * expected[0])


def test_documents_of_a_failing_host_are_rejected(spark):
    # Made-up hosts: one sends mostly junk, one is clean, one has a single bad document.
    good, junk = " ".join(f"w{i}" for i in range(80)), " ".join(f"## {i}" for i in range(60))
    rows = [(i, junk if i % 10 else good, "junk") for i in range(200)]
    rows += [(1000 + i, good, "clean") for i in range(300)] + [(5000, "too short", "tiny"), (5001, good, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = {r["doc_id"] for r in host_quality.judge_documents(docs).where("kept").collect()}
    assert kept == {*range(1000, 1300), 5001}
    assert {r["doc_id"] for r in host_quality.keep_good_documents(docs).collect()} == kept


def test_good_hosts_are_kept_where_most_documents_fail(spark):
    # Made-up hosts: large ones that mostly send junk, alike but for chance, and small ones with clean documents.
    good, junk = " ".join(f"w{i}" for i in range(80)), " ".join(f"## {i}" for i in range(60))
    rows = [(i, good if i % 40 < 12 else junk, f"poor{i % 4}") for i in range(1600)]
    rows += [(5000 + i, good, f"small{i}") for i in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = {r["doc_id"] for r in host_quality.judge_documents(docs).where("kept").collect()}
    assert kept == set(range(5000, 5020))


def test_token_counts_equal_the_library(docs, texts):
    pieces = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    expected = {(k, len((t or "").encode()), len(pieces.encode(t or ""))) for k, t in texts.items()}
    assert {tuple(r) for r in token_counts.token_counts(docs, MODEL).collect()} == expected


def test_token_counts_survive_a_full_state_table():
    with open(MODEL, "rb") as file:
        counter = token_counts.TokenTransducer(file.read(), max_states=10)
    pieces = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    for text in ["several words here", "other ones follow", "x" * 2000, ""]:
        assert counter.count([text]).tolist() == [len(pieces.encode(text))]


PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


# Made-up text with the shapes of personal data.
@pytest.mark.parametrize(
    "text",
    [
        "a@b.c@d.e.f x@y +12 34-56(78)9 1.2.3.4.5.6.7.8 300.1.1.1 4111-1111-1111-1111 4111 1111 1111 1112",
        "1" * 3000 + ".1.1.1 " + "a" * 3000 + "@x " + "+1" * 40,
        "",
    ],
)
def test_basic_kinds_are_the_leftmost_matches(text):
    expected = []
    for kind, pattern in PLAIN.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            valid = {
                "email": lambda: True,
                "ip": lambda m=m: all(int(p) <= 255 for p in m[0].split(".") if len(p) < 9) and max(map(len, m[0].split("."))) < 9,
                "card": lambda digits=digits: 16 <= len(digits) <= 19 and pii.luhn(digits),
                "phone": lambda digits=digits: 8 <= len(digits) <= 15,
            }[kind]
            if valid():
                expected.append((kind, *m.span()))
    assert [s[:3] for s in pii.find_spans(text) if s.kind in pii.BASE_KINDS] == expected


def test_checksums_and_context_decide_on_further_kinds():
    # Published example account number; the social security numbers are made up.
    assert [s.kind for s in pii.find_spans("pay to GB82 WEST 1234 5698 7654 32 now")] == ["iban"]
    assert pii.find_spans("pay to GB83 WEST 1234 5698 7654 32 now") == []
    assert [s.kind for s in pii.find_spans("SSN 123-45-6789")] == ["ssn"]
    assert pii.find_spans("part 123-45-6789") == []
    assert pii.find_spans("className 123-45-6789") == []
    assert [s.kind for s in pii.find_spans("123-45-6789 is my SSN")] == ["ssn"]
    assert pii.find_spans("123-45-6789" + " " * 40 + "SSN") == []


@pytest.mark.parametrize("after", ["", " BIC", " 12", " BANCO", " IBAN", " SEPA 2024 X", " GB82 WEST 1234 5698 7654 32", " Bank"])
@pytest.mark.parametrize(
    "account",
    # Published example account numbers.
    ["ES91 2100 0418 4502 0005 1332", "BE68539007547034", "PL61 1090 1014 0000 0712 1981 2874", "AT61 1904 3002 3457 3201"],
)
def test_account_numbers_end_before_the_next_word(account, after):
    text = f"REF AB12 CDEF {account}{after} and more"
    spans = [text[s.start : s.end] for s in pii.find_spans(text) if s.kind == "iban"]
    assert spans == [account, *([after.strip()] if "WEST" in after else [])]


def test_personal_data_report_and_redaction(docs, texts, no_docs):
    found = {r["doc_id"]: r for r in pii.personal_data(docs).collect()}
    assert found.keys() == texts.keys()
    clean = {r["doc_id"]: r for r in pii.redact_documents(docs).collect()}
    for key, text in texts.items():
        spans = found[key]["spans"]
        assert (clean[key]["text"] == text) == (spans == "")
        if text is not None:
            assert clean[key]["n_chars"] == len(clean[key]["text"])
            assert pii.find_spans(clean[key]["text"]) == []
        base = ",".join(s for s in spans.split(",") if s.split(":")[0] in pii.BASE_KINDS)
        assert found[key]["base_sha256"] == hashlib.sha256(base.encode()).hexdigest()
    assert any(r["n_card"] and r["n_email"] and r["n_ip"] and r["n_phone"] for r in found.values())
    assert pii.redact_documents(no_docs).schema == no_docs.schema
    assert pii.redact_documents(no_docs).count() == 0


def test_fingerprints_of_edited_and_following_texts(docs, texts):
    found = {r["doc_id"]: r for r in multiset_hash.edit_comparison(docs).collect()}
    assert found.keys() == texts.keys()
    order = sorted(texts)
    shown = lambda text: multiset_hash.fingerprint(text).astype(">u4").tobytes().hex()
    for key, following in zip(order, order[1:] + order[:1]):
        text, after = texts[key] or "", texts[following] or ""
        moved = len(text) // 4
        edited = text[: len(text) - moved] + after[:moved]
        row = found[key]
        assert row["n_chars"] == len(text)
        assert row["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert (row["fingerprint"], row["edited_fingerprint"]) == (shown(text), shown(edited))
        assert 0 <= row["near_next"] <= 1 and (text != after or row["near_next"] == 1)
    equal = {r["doc_id"]: r["fingerprint"] for r in multiset_hash.text_fingerprints(docs).collect()}
    assert equal == {k: r["fingerprint"] for k, r in found.items()}


def test_fingerprints_ignore_order_and_allow_deletion():
    a, b, c = "First passage.\n", "Second one.\n", "Third.\n"
    whole = multiset_hash.fingerprint(a + b + c)
    assert (whole == multiset_hash.fingerprint(c + a + b)).all()
    assert (whole - multiset_hash.hash_passages([b]) == multiset_hash.fingerprint(a + c)).all()


@pytest.mark.parametrize("end", ["\n", "\n\n", "\r\n"])
def test_fingerprints_ignore_the_order_of_paragraphs_without_a_final_line_end(end):
    paragraphs = ["First one. It has two sentences!", "a second " * 20 + "one", "...", "Third"]
    whole = multiset_hash.fingerprint(end.join(paragraphs))
    assert (whole == multiset_hash.fingerprint(end.join(paragraphs[::-1]))).all()
    assert (whole != multiset_hash.fingerprint(end.join(paragraphs[1:]))).any()
    text = end.join(paragraphs)
    for cut in range(len(text) + 1):
        for ending in ("", "x", ". y", "\nz", "\r\n"):
            changed = multiset_hash.replace_end(text, whole, cut, ending)
            assert (changed == multiset_hash.fingerprint(text[:cut] + ending)).all()


def test_empty_tables_give_empty_results(no_docs):
    assert host_quality.judge_documents(no_docs).count() == 0
    assert host_quality.keep_good_documents(no_docs).count() == 0
    assert token_counts.token_counts(no_docs, MODEL).count() == 0
    assert pii.personal_data(no_docs).count() == 0
    assert multiset_hash.edit_comparison(no_docs).count() == 0


def test_many_repeated_lines_are_told_apart():
    a, b = (multiset_hash.fingerprint(f"{line}\n" * (1 << 15)) for line in ("a", "b"))
    assert (a != b).any() and multiset_hash.likeness(a, b) < 0.5
