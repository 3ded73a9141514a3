"""Token counts, token files and byte-level BPE against the tokenizer libraries."""

import os

import numpy as np
import pytest
import sentencepiece
import tiktoken
from tokenizers import Tokenizer

from billflow.llm.byte_bpe import decode, encode, read_ranks
from billflow.llm.rans import CHECKPOINT, LANES, FrequencyTable, decode_block, encode_block, stretches
from billflow.llm.subwords import PartEncoder
from billflow.llm.token_counts import count_tokens
from billflow.llm.token_files import read_token_files, write_token_files

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_counts_equal_the_library_however_long_texts_are_cut(docs, texts):
    model = sentencepiece.SentencePieceProcessor(model_file=file("piece_bpe_32k.model"))
    for chunk, overlap in ((100, 5), (20_000, 200)):
        rows = count_tokens(docs.where("doc_id is not null"), file("piece_bpe_32k.model"), 100, chunk, overlap).collect()
        assert len(rows) == len(texts) + 1
        for r in rows:
            text = texts[r.doc_id] or ""
            n = len(model.encode(text))
            assert tuple(r)[1:] == (len(text.encode()), n, n > 100)


def test_token_files_hold_the_library_s_ids_in_order(spark, docs, texts, nothing, scratch):
    tokenizer = Tokenizer.from_file(file("byte_bpe_50k.json"))
    write_token_files(docs.dropDuplicates(["doc_id"]), f"{scratch}/tokens", file("byte_bpe_50k.json"), 2)
    start = 0
    for r in read_token_files(spark, f"{scratch}/tokens").orderBy("doc_id").collect():
        ids = [*tokenizer.encode(texts[r.doc_id] or "", add_special_tokens=False).ids, 2]
        assert (r.start, np.frombuffer(r.ids, "<u4").tolist()) == (start, ids)
        start += len(ids)
    write_token_files(nothing, f"{scratch}/none", file("byte_bpe_50k.json"), 2)
    assert read_token_files(spark, f"{scratch}/none").count() == 0


def test_token_files_count_ids_while_texts_are_encoded(spark, docs, scratch):
    write_token_files(docs, f"{scratch}/tokens", file("byte_bpe_50k.json"), 2)
    for row in spark.read.parquet(f"{scratch}/tokens/plain").collect():
        used, times = np.unique(np.frombuffer(row.ids, "<u4"), return_counts=True)
        assert np.frombuffer(row.used, np.int64).tolist() == used.tolist()
        assert np.frombuffer(row.times, np.int64).tolist() == times.tolist()


def test_new_parts_get_the_library_s_ids():
    made_up = ["grün Øre, naïve. Ĳssel\nnext, line.\tx ×a a÷b", "ªb º µm ɐa Жук, 日本 x9 don't it's", " \u00a0a\u2003b  c, ,. ."]
    ids = [Tokenizer.from_file(file("byte_bpe_50k.json")).encode(t, add_special_tokens=False).ids for t in made_up]
    coder = PartEncoder(file("byte_bpe_50k.json"))
    for _ in range(2):  # new parts first, then remembered ones
        assert [x.tolist() for x in coder.encode(made_up)] == ids


def test_blocks_decode_from_any_checkpoint_and_show_damage():
    random = np.random.default_rng(2)
    ids = (random.pareto(0.7, 3 * CHECKPOINT * LANES + 77) * 3).clip(0, 49_000).astype(np.uint32)
    table = FrequencyTable(np.bincount(ids))
    block = encode_block(ids, table)
    assert np.array_equal(decode_block(block, table), ids)
    assert np.array_equal(np.concatenate(list(stretches(block, table, 2))), ids[2 * CHECKPOINT * LANES:])
    damaged = bytearray(block)
    damaged[-1000] ^= 1  # damaged on purpose
    with pytest.raises(ValueError):
        decode_block(bytes(damaged), table)


def test_byte_bpe_equals_the_library_and_decodes_to_the_text(docs, texts, nothing):
    ranks = read_ranks(file("byte_bpe_50k.tiktoken"))
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = encode(docs.where("doc_id is not null"), ranks).select("doc_id", "ids", decode("ids", ranks)).collect()
    assert len(rows) == len(texts) + 1
    for doc_id, ids, decoded in rows:
        text = texts[doc_id] or ""
        assert ids == library.encode_ordinary(text)
        assert bytes(decoded) == text.encode()
    assert encode(nothing, ranks).count() == 0


def test_byte_bpe_encodes_long_words_and_forgets_words(spark):
    ranks = read_ranks(file("byte_bpe_50k.tiktoken"))
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    random = np.random.default_rng(4)
    words = ["".join(random.choice(list("aaaehnrtéß"), n)) for n in random.integers(1, 20, 60)]
    texts = ["", *(" ".join(random.choice(words, 12)) for _ in range(80)), "a" * 999 + "".join(random.choice(list("thean"), 9000))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    for sizes in ((1, 1), (300, 500), (300, 10**6)):
        found = dict(encode(docs, ranks, batch_characters=sizes[0], remembered_characters=sizes[1]).collect())
        assert found == {i: library.encode_ordinary(t) for i, t in enumerate(texts)}
