"""Test binary token records: byte layout, index, and round trip to the reference tokenizer's ids."""

import struct
import zlib
from pathlib import Path
from unittest import mock

import pyarrow as pa
import pytest
from tripmill.llm.corpus import tokenizer_path
from tripmill.llm.queries import token_record_checksums
from tripmill.llm.token_records import (
    CorruptRecordError,
    _Encoder,
    encode_record,
    decode_record,
)


def test_detects_truncation_or_corruption_at_every_byte():
    record = encode_record(b"123456789")
    # The CRC-32 of these digits is 0xCBF43926; rotated right by 15 bits it is 0x724D97E8.
    assert record[-4:] == struct.pack("<I", (0x724D97E8 + 0xA282EAD8) % 2**32)
    for pos in range(len(record)):
        for corrupted in (
            record[:pos],
            record[:pos] + bytes([record[pos] ^ 4]) + record[pos + 1 :],
        ):
            with pytest.raises(CorruptRecordError):
                decode_record(corrupted)


def encoders():
    tokenizer_json = Path(tokenizer_path("word_bpe_49k.json")).read_text(
        encoding="utf-8"
    )
    return [_Encoder(tokenizer_json, 1, word_by_word) for word_by_word in (True, False)]


def test_uncached_words_are_batched_into_few_tokenizer_inputs():
    word_encoder, text_encoder = encoders()
    texts = pa.array([" ".join(f"Word{number}," for number in range(2000))])
    tokenizer_spy = word_encoder._tokenizer = mock.Mock(wraps=word_encoder._tokenizer)
    assert word_encoder.encode(texts) == text_encoder.encode(texts)
    assert (
        sum(
            len(call.args[0]) for call in tokenizer_spy.encode_batch_fast.call_args_list
        )
        < 20
    )


@pytest.mark.parametrize(
    "odd", ["\x01 a\x01 \x01b", "\u00a0 \u0301e 's <|endoftext|> ΟΔΟΣ"]
)
def test_ids_stay_aligned_for_words_with_separator_or_no_tokens(odd):
    word_encoder, text_encoder = encoders()
    texts = pa.array(["first", *odd.split(" "), "last", f"last {odd} first"])
    assert word_encoder.encode(texts) == text_encoder.encode(texts)
