"""State storage for streams that need multiple passes over each micro-batch."""

import json
import uuid

from pyspark.sql import DataFrame, SparkSession

from feedsift.files import Files, join

MIN_EVENT_TIME = -(2**62)


class BatchStateStore:
    """Persists state rows and a watermark between micro-batches in the stream's checkpoint.

    State is versioned by batch ID, so a retried batch starts from the same state.
    """

    def __init__(self, spark: SparkSession, checkpoint: str, schema: str):
        self._spark = spark
        self._schema = schema
        self._folder = join(checkpoint, "handover")
        self._files = Files(spark, checkpoint)
        self._own: dict[int, list[str]] = {}

    def receive(self, batch_id: int) -> tuple[DataFrame, int]:
        """Load the state rows and watermark saved by the previous batch."""
        if batch_id == 0:
            return (
                self._spark.createDataFrame([], self._schema).limit(0),
                MIN_EVENT_TIME,
            )
        manifest = json.loads(self._files.read_text(self._note(batch_id - 1)))
        state = self._spark.read.schema(self._schema).parquet(
            join(self._folder, manifest["rows"])
        )
        return state, manifest["clock"]

    def leave(self, batch_id: int, state: DataFrame, watermark: int) -> DataFrame:
        """Save a batch's state unless an earlier attempt did, and return the stored rows."""
        manifest_path = self._note(batch_id)
        data_dir = uuid.uuid4().hex
        if not self._files.exists(manifest_path):
            state.write.parquet(join(self._folder, data_dir))
            self._files.write_text(
                manifest_path, json.dumps({"rows": data_dir, "clock": watermark})
            )
            self._own[batch_id] = [manifest_path, join(self._folder, data_dir)]
        # Delete old state. Spark replays at most one batch, which needs its predecessor's state.
        for path in self._own.pop(batch_id - 3, ()):
            self._files.remove_own(path)
        return self.receive(batch_id + 1)[0]

    def _note(self, batch_id: int) -> str:
        return join(self._folder, f"{batch_id}.json")
