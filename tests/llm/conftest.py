import pytest
from tokenizers import Tokenizer

from doublebill.llm.encoding import resolve_vocabulary_path
from doublebill.llm.queries import WORD_VOCABULARY
from doublebill.sources.scratch import materialize
from tests.llm.corpora import EDGE_CASE_ROWS, make_corpus_df


@pytest.fixture(scope="session")
def odd_docs(spark):
    return materialize(make_corpus_df(spark, EDGE_CASE_ROWS))


@pytest.fixture(scope="session")
def no_docs(spark):
    return materialize(make_corpus_df(spark, []))


@pytest.fixture(scope="session")
def library_ids():
    """Return a function that encodes a whole text to token ids with the tokenizers library."""
    tokenizer = Tokenizer.from_file(resolve_vocabulary_path(WORD_VOCABULARY))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
