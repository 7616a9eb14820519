"""Tokenizer alignment against a plain version that encodes whole texts."""

import hashlib
import os
from collections import Counter, defaultdict
from itertools import accumulate

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from encore.llm import alignment
from encore.llm.tables import read_table
from encore.llm.tokens import _byte_names, default_tokenizer

PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
# made-up rows: nulls, odd spaces, signs that stand for spaces or bytes, special strings, repeated rows, a very long text
ODD = [(1, None, 1), (2, "", 1), (3, " ", 1), (4, "  two  spaces ", 1), (5, "the cat\nthe\t cat", 1), (5, "the cat\nthe\t cat", 1), (6, "a ▁b", 1),
       (7, "x <|endoftext|> </s> <0x41> <unk>", 1), (None, "½ ﬁ é 漢字 λόγος слово 😀 don't we'll", 1), (8, "the internationalisation 12345 " * 4000, 1),
       (9, "\x00 \x1f \x85 　 ​", 1), (10, "word" * 500, 1)]


def aligned(texts):
    library, pieces, names = Tokenizer.from_file(default_tokenizer()), SentencePieceProcessor(model_file=PIECES), _byte_names()
    library.encode_special_tokens = True
    rows, counts = [], Counter()
    for doc, text in texts:
        whole = (" " + text).encode() if text else b""
        a = library.encode(" " + text, add_special_tokens=False).ids if text else []
        b = pieces.encode(text or "")
        sides = [[bytes(names[c] for c in library.id_to_token(i)) for i in a],
                 [bytes([int(pieces.id_to_piece(i)[3:-1], 16)]) if pieces.is_byte(i) else pieces.id_to_piece(i).replace("▁", " ").encode() for i in b]]
        if not text or any(b"".join(side) != whole for side in sides):
            rows.append((doc, [], 0, 0, [], ""))
            continue
        owner, ends = [[], []], []
        for side, own in zip(sides, owner):
            for k, token in enumerate(side):
                own += [k] * len(token)
            ends.append(dict(zip(accumulate(map(len, side)), range(1, len(side) + 1))))
        links = sorted(set(zip(*owner)))
        groups, i, j = [], 0, 0
        for end in sorted(ends[0].keys() & ends[1].keys()):
            groups.append(",".join(map(str, a[i:ends[0][end]])) + "|" + ",".join(map(str, b[j:ends[1][end]])))
            i, j = ends[0][end], ends[1][end]
        found = [(a[i], b[j]) for i, j in links]
        counts.update(found)
        rows.append((doc, a, len(b), len(groups), found, hashlib.sha256(";".join(groups).encode()).hexdigest()))
    highest = defaultdict(int)
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    return Counter((doc, len(a), n_b, groups, len(links), sum(counts[p] == highest[p[1]] for p in links), sum(counts[p] for p in links), digest)
                   for doc, a, n_b, groups, links, digest in rows)


@pytest.mark.parametrize("kind, run_bytes, merged", [("landed", 8 << 20, 512), ("landed", 100_000, 3), ("odd", 50, 2), ("empty", 50, 2)])
def test_alignment(spark, sf001, kind, run_bytes, merged):
    docs = read_table(spark, sf001, "documents") if kind == "landed" else spark.createDataFrame(
        ODD if kind == "odd" else [], "doc_id long, text string, run int")
    found = alignment.align_tokenizers(docs, default_tokenizer(), PIECES, run_bytes, parts=5, merged=merged).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256").collect()
    assert Counter(map(tuple, found)) == aligned([(r.doc_id, r.text) for r in docs.collect()])
