"""Flat token files: the ids of many documents, each followed by a separator, without an index."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame

from playpulse.llm.scratch import keep
from playpulse.llm.token_scan import open_store
from playpulse.llm.tokens import word_encoder

#: The id that ends a document: the end of text of the 49,408-word vocabulary.
SEPARATOR = 49407


def write_token_files(documents: DataFrame, folder: str, tokenizer: str) -> DataFrame:
    """Write one file per partition; return which document stands where: name, document, doc_id.

    A file is written under the name of its task's attempt and renamed when it is whole.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        task, encoder = TaskContext.get(), word_encoder(tokenizer, plain=True)
        store, place = open_store(folder)
        name, part, count = f"tokens-{task.partitionId():06d}.bin", f"{place}/_attempt-{task.taskAttemptId()}", 0
        store.create_dir(place)
        with store.open_output_stream(part) as out:
            for batch in batches:
                for coded in encoder.encode_all(batch["text"]):
                    out.write(np.append(np.frombuffer(coded, "<u4"), SEPARATOR).astype("<u2").tobytes())
                yield pd.DataFrame({"name": name, "document": range(count, count + len(batch)), "doc_id": batch["doc_id"]})
                count += len(batch)
        store.move(part, f"{place}/{name}")

    return keep(documents.select("doc_id", "text").mapInPandas(run, "name string, document long, doc_id long"), "token-file-rows")
