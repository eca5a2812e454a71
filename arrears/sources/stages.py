"""Track a job's completed stages so that a restart can skip them."""

import hashlib
import json
import logging
import re
import uuid
from collections.abc import Callable
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame

from arrears.sources.files import read_json, write_json

log = logging.getLogger(__name__)

# Plan nodes whose output isn't determined by the serialized plan: user code, current-time functions and subqueries.
_OPAQUE_PLAN_NODE_PATTERN = re.compile(
    r'"class":"[\w.]*(Python|Pandas|Arrow|UDF|Object|Typed|Current|Now|Subquery|Exists)'
)


class StageTracker:
    """Writes one completion marker per stage under ``output/_stages``, after all of the stage's tables are written.

    A marker stores the stage's settings and a fingerprint of the input: its file paths, sizes and modification times,
    and its logical plan. Any change to these invalidates the marker, so an output directory never mixes results from
    different runs. An input that can't be fingerprinted never matches a marker from a previous run.
    """

    def __init__(self, source: DataFrame, output: str):
        self._spark = source.sparkSession
        self._folder = f"{output}/_stages"
        self._source = _fingerprint_source(source) or uuid.uuid4().hex

    def is_finished(self, name: str, settings: Any = None) -> bool:
        return read_json(self._spark, self._path(name)) == self._marker(settings)

    def begin(self, name: str) -> None:
        """Invalidate any existing marker, because the stage's tables are about to be overwritten."""
        write_json(self._spark, self._path(name), None)

    def finish(self, name: str, settings: Any = None) -> None:
        write_json(self._spark, self._path(name), self._marker(settings))

    def run(
        self, name: str, stage_fn: Callable[[], object], settings: Any = None
    ) -> None:
        """Run a stage unless it has already completed."""
        if self.is_finished(name, settings):
            log.info("Keeping the finished stage %s", name)
            return
        self.begin(name)
        stage_fn()
        self.finish(name, settings)

    def _path(self, name: str) -> str:
        return f"{self._folder}/{name}.json"

    def _marker(self, settings: Any) -> dict[str, Any]:
        return {"source": self._source, "settings": json.loads(json.dumps(settings))}


def _fingerprint_source(source: DataFrame) -> str | None:
    """Hash the logical plan and input file metadata, stably across sessions. Return None if they don't determine the rows."""
    plan = source._jdf.queryExecution().analyzed()
    input_files = source.inputFiles()
    leaves = [plan.collectLeaves().apply(i) for i in range(plan.collectLeaves().size())]
    if (
        not input_files
        or not plan.deterministic()
        or any(leaf.nodeName() != "LogicalRelation" for leaf in leaves)
    ):
        return None
    relations = [leaf.relation() for leaf in leaves]
    plan_json = plan.canonicalized().toJSON()
    if _OPAQUE_PLAN_NODE_PATTERN.search(plan_json) or any(
        rel.getClass().getSimpleName() != "HadoopFsRelation" for rel in relations
    ):
        return None
    scans = [
        [
            attr.toString()
            for attr in (
                rel.fileFormat(),
                rel.options(),
                rel.schema(),
                rel.location().rootPaths(),
            )
        ]
        for rel in relations
    ]
    escaped_paths = [
        re.sub(r"[][{}*?\\]", r"\\\g<0>", unquote(uri)) for uri in input_files
    ]
    files_df = source.sparkSession.read.format("binaryFile").load(escaped_paths)
    file_stats = files_df.selectExpr(
        "count(*)", "bit_xor(xxhash64(path, length, modificationTime))"
    ).first()
    hash_input = [
        re.sub('"jvmId":"[^"]*"', "", plan_json),
        scans,
        source.columns,
        file_stats,
    ]
    return hashlib.sha256(json.dumps(hash_input).encode()).hexdigest()
