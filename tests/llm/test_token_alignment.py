"""Token alignment against every pair of tokens, with the libraries' own encoders."""

import os

import pytest

from tests.llm import plain
from tidemark.llm import token_alignment

FOLDER = os.environ.get("TOKENIZER_DIR", "")


@pytest.fixture(scope="module")
def encoders():
    """Each returns (id, bytes) of every token; A's bytes come from a file of ranks that the operator doesn't read."""
    import base64

    import sentencepiece
    from tokenizers import Tokenizer

    byte_level = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json")
    byte_level.encode_special_tokens = True
    with open(f"{FOLDER}/byte_bpe_50k.tiktoken", "rb") as file:
        spelled = {int(k): base64.b64decode(b) for b, k in map(bytes.split, file)}
    pieces = sentencepiece.SentencePieceProcessor(model_file=f"{FOLDER}/piece_bpe_32k.model")

    def of_piece(k: int) -> bytes:
        name = pieces.id_to_piece(k)
        return bytes.fromhex(name[3:5]) if pieces.is_byte(k) else name.replace("\u2581", " ").encode()

    return (lambda t: [(k, spelled[k]) for k in byte_level.encode(" " + t, add_special_tokens=False).ids],
            lambda t: [(k, of_piece(k)) for k in pieces.encode(t)])


TEXTS = plain.ODD_TEXTS + [
    "The cat sat on the mat.", "The cat sat on the mat.", "The cat sat on the mat.", "naïve café 東京 🤖 don't", "a  b   c\n\n d\t", " lead and trail ",
    "<|endoftext|> <s> </s> <0x41>", "under\u2581score is changed by one of them", "\x00 control", "ﬁ ligature ① ２"]


@pytest.mark.parametrize("pairs_per_pass", [token_alignment.PAIRS_PER_PASS, 40])
def test_measures_match_all_pairs_of_tokens(spark, encoders, pairs_per_pass):
    rows = [(k, t, "x", 0) for k, t in enumerate(TEXTS)] + [(0, TEXTS[12], "y", 1), (None, "no id", None, None)]
    docs = spark.createDataFrame(rows, "doc_id BIGINT, text STRING, digest STRING, n_a INT").repartition(3)
    out, pairs = token_alignment.align_tokenizers(docs, FOLDER, pairs_per_pass=pairs_per_pass)
    want, counts = plain.token_pairs([r[1] for r in rows], *encoders)
    got = sorted(((r["doc_id"], r["n_a"], r["n_b"], r["n_groups"], r["n_links"], r["n_best"], r["count_sum"], r["groups_sha256"])
                  for r in out.collect()), key=str)
    assert got == sorted(((r[0], *w) for r, w in zip(rows, want)), key=str)
    assert {(r["b"], r["a"]): r["n"] for r in pairs.collect()} == counts


def test_no_documents_have_no_pairs(spark):
    out, pairs = token_alignment.align_tokenizers(spark.createDataFrame([], "doc_id BIGINT, text STRING"), FOLDER)
    assert out.count() == pairs.count() == 0


def test_a_very_long_run_of_spaces_is_encoded(encoders):
    tools = token_alignment.load_tokenizers(f"{FOLDER}/byte_bpe_50k.json", f"{FOLDER}/piece_bpe_32k.model")
    text = "a" + " " * 150_000 + "b"
    assert tools.encode_a(" " + text) == [k for k, _ in encoders[0](text)]
