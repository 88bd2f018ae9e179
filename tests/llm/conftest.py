import pytest
from hypothesis import settings

from footfall.llm.byte_bpe import Vocabulary
from footfall.llm.corpus import get_tokenizer_path
from footfall.llm.queries import BYTE_BPE_RANKS_FILE
from footfall.session import SHUFFLE_PARTITIONS, session_settings

settings.register_profile("repeatable", deadline=None, derandomize=True, database=None)
settings.load_profile("repeatable")


@pytest.fixture(scope="package", autouse=True)
def few_tasks_and_small_batches(spark):
    overrides = {
        SHUFFLE_PARTITIONS: 3,
        "spark.sql.leafNodeDefaultParallelism": 2,
        "spark.sql.execution.arrow.maxRecordsPerBatch": 37,
    }
    with session_settings(spark, overrides):
        yield


@pytest.fixture(scope="package")
def vocabulary():
    return Vocabulary.read(get_tokenizer_path(BYTE_BPE_RANKS_FILE))
