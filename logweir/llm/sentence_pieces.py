"""SentencePiece encoding and decoding, with each piece's byte offsets in the original text."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweir.llm.batches import map_texts
from logweir.llm.kernels.piece_model import parse_piece_model
from logweir.llm.kernels.texts import TextBatch
from logweir.llm.kernels.word_cache import CACHE_BYTES
from logweir.sources import filesystem

_ENCODED_SCHEMA = "ids array<int>, starts array<int>, ends array<int>"


def encode_pieces(
    documents: DataFrame, model_path: str, *, round_trip: bool = False
) -> DataFrame:
    """Tokenise each full text exactly as the SentencePiece library does, without BOS or EOS ids.

    Text is normalised with the model's character map, tracking the source offset of every byte. The normalised text
    is segmented, and each piece's offsets are mapped back through that alignment. Does not shuffle.

    Returns one row per input row: ``doc_id``, the token ``ids``, and their ``starts`` and ``ends`` as UTF-8 byte
    offsets into the original text. If one character produces several pieces, the last gets its span and the others
    get empty spans. With ``round_trip``, the text ``decoded`` from the ids is also included.

    Null and empty texts have no pieces. Rows are encoded independently, so duplicate rows and null ids are
    preserved. Other columns are ignored. Empty input gives empty output.
    """
    model = parse_piece_model(filesystem.read_bytes(documents.sparkSession, model_path))

    def encode(texts: TextBatch, _: pa.RecordBatch):
        columns = model.encode(texts)
        return None, columns | (
            {"decoded": model.decode(columns["ids"])} if round_trip else {}
        )

    schema = f"{_ENCODED_SCHEMA}, decoded string" if round_trip else _ENCODED_SCHEMA
    return map_texts(documents, encode, schema, batch_bytes=CACHE_BYTES // 2)


def decode_pieces(df: DataFrame, model_path: str) -> DataFrame:
    """Decode each row's token ``ids`` into a ``decoded`` column, replacing any existing column of that name.

    A null array decodes to null. Null elements and out-of-vocabulary ids decode to the unknown piece.
    """
    model = parse_piece_model(filesystem.read_bytes(df.sparkSession, model_path))

    def decode(ids: pa.Array) -> pa.Array:
        return model.decode(ids)

    return df.withColumn("decoded", F.arrow_udf(decode, "string")("ids"))
