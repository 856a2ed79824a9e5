"""Token counting without full tokenization, using dynamic programming over a shared trie.

Each task builds a trie of the distinct pre-tokens in a few megabytes of text, computes the forward
score of every prefix once, and stores the token count of the best segmentation at each terminal
node. A text's count is the sum over its pre-tokens. This needs neither token ids nor a shuffle.
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8

from linework.llm.documents import folded, restore_columns
from linework.llm.lattice import build_unchunked_lattice
from linework.llm.vocabulary import Vocabulary
from linework.llm.words import make_text_udf


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``n_tokens``, the number of tokens in each text, excluding BOS and EOS tokens.

    Null and empty texts have 0 tokens. Each row is counted independently, so ids and duplicate rows
    do not matter. Long texts and words are never truncated. Empty input returns no rows.
    """

    def count_batch_tokens(texts: pa.Array) -> pa.Array:
        return pa.array(build_unchunked_lattice(vocabulary, texts).token_counts())

    n_tokens = make_text_udf(count_batch_tokens, "long")(make_valid_utf8("text"))
    return restore_columns(folded(docs), docs.columns, n_tokens=n_tokens)
