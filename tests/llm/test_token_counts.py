import os

import pytest

from clinispark.llm import encoders
from clinispark.llm.token_counts import with_token_counts
from tests.llm.rows import documents, empty, frame

# Made-up texts: names of special tokens, odd spacing and marks.
ODD = ["<|endoftext|>", "a<|startoftext|> b <|endoftext|>c", "it's  I'LL\n\nwe've", " leading", "trailing \n",
       "é ́x e\ń", "日本語 テキスト。次の文。", "x y z\x85q\x1ct", "ΣΑΣ ς İi", "🙂🙂 ok", "\n \n", " ", "12 345,6"]


def rows():
    found = documents()
    return found + [(1000 + i, t, None, None, 1, 0.5, "clash") for i, t in enumerate(ODD)]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"])
def test_counts_are_those_of_the_library(spark, name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    if name.endswith(".json"):
        from tokenizers import Tokenizer

        model = Tokenizer.from_file(path)
        count = lambda t: len(model.encode(t, add_special_tokens=False))
    else:
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        count = lambda t: len(model.encode(t))
    found = with_token_counts(frame(spark, rows()), name, limit=100).select("doc_id", "n_bytes", "n_tokens", "over_limit")
    expected = [(i, len((t or "").encode()), n := count(t or ""), n > 100) for i, t, *_ in rows()]
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_slices_end_at_cuts_and_join_to_the_text():
    for text in ["one two\nthree  four " * 50, "nospaces" * 40, "", " a b"]:
        found = list(encoders.slices(text, 30))
        assert "".join(found) == text
        assert all(len(x) < 50 for x in found) or " " not in text
        assert [p for x in found for p in encoders.CUT.split(x)] == encoders.CUT.split(text)


def test_sliced_texts_and_forgotten_parts_count_the_same(monkeypatch):
    import pyarrow as pa

    from clinispark.llm import token_counts

    texts = pa.array([t for _, t, *_ in rows()])
    whole = token_counts.TokenCounter("word_bpe_49k.json", None)(texts)
    monkeypatch.setattr(token_counts, "MEMO", 5)
    monkeypatch.setattr(token_counts, "balanced", lambda t: encoders.balanced(t, 40))
    assert token_counts.TokenCounter("word_bpe_49k.json", None)(texts) == whole


def test_empty_table_and_kept_columns(spark):
    assert with_token_counts(empty(spark), "word_bpe_49k.json").count() == 0
    found = with_token_counts(frame(spark), "word_bpe_49k.json", keep=["doc_id"])
    assert found.columns == ["doc_id", "n_bytes", "n_tokens", "over_limit"]
