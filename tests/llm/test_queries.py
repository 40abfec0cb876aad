"""The corpus jobs on the small sample tables, against plain Python over all documents."""

import hashlib
import os
import re
import zlib
from collections import Counter

from tokenizers import Tokenizer

from panelcast.llm import queries

SPACE = " \t\n\v\f\r"


def documents(spark, small):
    return {r.doc_id: r for r in queries.table(spark, small, "documents").collect()}


def fold(doc_id, folds):
    return zlib.crc32(str(doc_id).encode()) % folds


def test_lines_of_ten_or_more_documents_go(spark, small):
    docs = documents(spark, small)
    key = lambda line: re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(SPACE))
    lines = {k: (r.text or "").split("\n") for k, r in docs.items()}
    count = Counter(x for own in lines.values() for x in {key(line) for line in own} if x)
    expected = set()
    for k, own in lines.items():
        kept = [line for line in own if count[key(line)] < 10]
        expected.add((k, len(own), len(own) - len(kept), hashlib.sha256("\n".join(kept).encode()).hexdigest()))
    found = queries.repeated_line_removal(spark, small).select("doc_id", "n_lines", "n_dropped", "kept_sha256").collect()
    assert len(found) == len(docs) and set(map(tuple, found)) == expected


def test_languages_and_quality_hold_on_documents_that_were_held_out(spark, small):
    docs = documents(spark, small)
    found = queries.document_languages(spark, small).collect()
    assert {(r.doc_id, r.held_out) for r in found} == {(k, fold(k, 5) == 0) for k in docs}
    judged = [r.lang_pred == docs[r.doc_id].lang for r in found if r.held_out and docs[r.doc_id].lang and r.lang_pred != "und"]
    assert len(judged) > 20 and sum(judged) >= 0.95 * len(judged)

    scored = queries.document_quality(spark, small).collect()
    assert {(r.doc_id, r.held_out, r.predicted) for r in scored} == {(r.doc_id, fold(r.doc_id, 4) == 2, int(r.score >= 0.7)) for r in scored}
    assert len(scored) == len(docs) and all(0 <= r.score <= 1 for r in scored)


def test_stored_ids_are_those_of_the_tokenizer(spark, small):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    start, expected = 0, []
    for k, r in sorted(documents(spark, small).items()):
        ids = [*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 2]
        expected.append((k, start, len(ids), zlib.crc32(b"".join(x.to_bytes(4, "little") for x in ids))))
        start += len(ids)
    assert list(map(tuple, queries.stored_token_ids(spark, small).orderBy("doc_id").collect())) == expected
