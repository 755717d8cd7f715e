import hashlib
import os
from collections import Counter, defaultdict

import pytest

from clinispark.llm.token_alignment import align_tokens
from tests.llm.rows import documents, empty, frame

A, B = "byte_bpe_50k.json", "piece_bpe_32k.model"
# Made-up texts: names of special tokens, the mark that stands for a space, odd spacing.
ODD = ["<|endoftext|> <s> </s>", "a▁b c", "▁", "it's  two\n\nlines", " leading", "trailing \n", "é ́x",
       "日本語 テキスト。", "x y z\x85q\x1ct", "🙂🙂 ok", "\n \n", " ", "=" * 300, "<0x0A>"]


def rows():
    return documents() + [(1000 + i, t, None, None, 1, 0.5, "clash") for i, t in enumerate(ODD)]


def byte_of(char):
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    moved = [b for b in range(256) if b not in plain]
    return ord(char) if ord(char) in plain else moved[ord(char) - 256]


def groups_of(text, first, second):
    """Groups of token ids, from the two libraries' own encodings of the whole text."""
    a = first.encode(" " + text, add_special_tokens=False).ids
    b = second.encode(text)
    bytes_a = [bytes(map(byte_of, first.id_to_token(i))) for i in a]
    bytes_b = []
    for piece in map(second.id_to_piece, b):
        coded = len(piece) == 6 and piece.startswith("<0x")
        bytes_b.append(bytes([int(piece[3:5], 16)]) if coded else piece.replace("▁", " ").encode())
    if not b"".join(bytes_a) == b"".join(bytes_b) == (" " + text).encode():
        return []

    def ends(tokens):
        at, found = 0, []
        for t in tokens:
            at += len(t)
            found.append(at)
        return found

    shared = sorted(set(ends(bytes_a)) & set(ends(bytes_b)))
    groups = {e: ([], []) for e in shared}
    for side, (ids, tokens) in enumerate([(a, bytes_a), (b, bytes_b)]):
        for i, end in zip(ids, ends(tokens)):
            groups[min(e for e in shared if e >= end)][side].append(i)
    return list(groups.values())


@pytest.fixture(scope="module")
def expected():
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(os.path.join(folder, A))
    first.encode_special_tokens = True
    second = SentencePieceProcessor(model_file=os.path.join(folder, B))
    groups = {i: groups_of(t[:6000], first, second) if t else [] for i, t, *_ in short_rows()}
    links = {i: Counter((a, b) for x, y in g for a in x for b in y) for i, g in groups.items()}
    count = Counter(pair for found in links.values() for pair in found)
    best = defaultdict(int)
    for (a, _), n in count.items():
        best[a] = max(best[a], n)
    out = []
    for i, g in groups.items():
        text = ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in g)
        out.append((i, sum(len(x) for x, _ in g), sum(len(y) for _, y in g), len(g), sum(links[i].values()),
                    sum(n for p, n in links[i].items() if count[p] == best[p[0]]),
                    sum(n * count[p] for p, n in links[i].items()),
                    hashlib.sha256(text.encode()).hexdigest() if g else ""))
    return sorted(out)


def short_rows():
    """The comparison looks up ends one by one, so its texts are short."""
    return [(i, t and t[:3000], *rest) for i, t, *rest in rows()]


@pytest.mark.parametrize("common", [1 << 20, 50, 0])
def test_equals_the_libraries_own_tokens(spark, expected, common):
    found = align_tokens(frame(spark, short_rows()), A, B, common_pairs=common).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
    assert sorted(map(tuple, found.collect())) == expected


def test_sliced_texts_and_forgotten_windows_align_the_same(monkeypatch):
    import pyarrow as pa

    from clinispark.llm import encoders, token_alignment

    texts = pa.array([t for _, t, *_ in rows()])
    whole = token_alignment.Aligner(A, B, None)(texts)
    monkeypatch.setattr(token_alignment, "MEMO", 5)
    monkeypatch.setattr(token_alignment, "balanced", lambda t: encoders.balanced(t, 40))
    assert token_alignment.Aligner(A, B, None)(texts) == whole


def test_repeated_rows_each_count_and_an_empty_table_stays_empty(spark):
    rows = [(1, "same text", None, None, 1, 0.5, "x"), (1, "same text", None, None, 1, 0.5, "x")]
    found = align_tokens(frame(spark, rows), A, B, keep=["doc_id"]).collect()
    assert len(found) == 2 and all(r.count_sum == 2 * r.n_links > 0 for r in found)
    assert align_tokens(empty(spark), A, B).count() == 0
