"""Tables with exactly-once batch writes for streaming sinks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimhistory.folders import Folder
from dimhistory.operators.feeds import latest_per_key
from dimhistory.operators.skew import fits_broadcast, bloom_filter_by_keys
from dimhistory.sources.table import Table
from dimhistory.specs import TableSpec

LAYER = "layer"
MAX_LAYERS = 8
MAX_PUSHDOWN_KEYS = 100


def has_batch(table: Table, batch_token: str) -> bool:
    """Return whether a batch is already committed. A stream only ever replays its latest batch."""
    return table.version().properties.get("batch") == batch_token


def append_idempotently(table: Table, df: DataFrame, batch_token: str) -> None:
    """Append a batch's rows, unless an earlier attempt already committed them."""
    if not has_batch(table, batch_token):
        table.append(df, batch=batch_token)


class MergeOnReadTable:
    """A table with one row per key, whose merge cost scales with batch size rather than table size.

    Rewriting the table for every micro-batch would not scale. Each batch is stored as a numbered
    *layer* instead, reads return the latest row per key, and layers are compacted as they accumulate.
    Latest means the highest ``order`` value, or by default the most recent batch. Since reads
    deduplicate by key, a merge needs no audit.
    """

    def __init__(self, warehouse: Folder, spec: TableSpec, order: str = LAYER):
        self.key = list(spec.key)
        self.order = order
        self.table = Table(
            warehouse,
            TableSpec(spec.name, {**spec.columns, LAYER: "int"}, partition_by=LAYER),
        )

    def read(self) -> DataFrame:
        return self._newest(self.table.read(), self.table.partitions())

    def lookup(
        self, lookup_df: DataFrame, *, before_layer: int | None = None
    ) -> DataFrame:
        """Return the stored rows whose key occurs in ``lookup_df``.

        A small key set is pushed down to the scan, which skips most pages of the sorted layers. Larger sets are
        broadcast, either directly or as a Bloom filter, to avoid shuffling unmatched rows.
        """
        layers = [
            layer
            for layer in self.table.partitions()
            if before_layer is None or layer < before_layer
        ]
        df = self.table.read(layers)
        keys_df = lookup_df.select(*self.key)
        if not layers:
            return self._newest(df, layers)
        if len(key_rows := keys_df.take(MAX_PUSHDOWN_KEYS + 1)) <= MAX_PUSHDOWN_KEYS:
            df = df.filter(F.col(self.key[0]).isin([*{row[0] for row in key_rows}]))
            keys_df = F.broadcast(keys_df)
        elif fits_broadcast(keys_df):
            keys_df = F.broadcast(keys_df)
        else:
            df = bloom_filter_by_keys(df, keys_df, self.key)
            keys_df = keys_df.distinct()
        return self._newest(df.join(keys_df, self.key, "left_semi"), layers)

    def merge(self, updates_df: DataFrame, batch_token: str) -> int:
        """Upsert one row per key, unless this batch is already committed. Return the batch's layer."""
        if not has_batch(self.table, batch_token):
            if len(self.table.partitions()) >= MAX_LAYERS:
                self.compact()
            layer = self.table.version().number + 1
            self.table.append(
                self._as_layer(updates_df, layer), batch=batch_token, layer=layer
            )
        return self.table.version().properties["layer"]

    def compact(self) -> None:
        """Compact the recent layers into one.

        An old layer is skipped while it is larger than all newer layers combined, so the bulk of the table
        is rewritten only when it has doubled in size.
        """
        layers = self.table.partitions()
        sizes = [self.table.size(layer) for layer in layers]
        while len(layers) > 2 and sizes[0] > sum(sizes[1:]):
            layers, sizes = layers[1:], sizes[1:]
        if len(layers) > 1:
            compacted_df = self._newest(self.table.read(layers), layers)
            self.table.replace_partitions(
                self._as_layer(compacted_df, layers[-1]), layers
            )

    def _as_layer(self, df: DataFrame, layer: int) -> DataFrame:
        return df.withColumn(LAYER, F.lit(layer)).sortWithinPartitions(LAYER, *self.key)

    def _newest(self, df: DataFrame, layers: list[int]) -> DataFrame:
        return (
            latest_per_key(df, self.key, self.order) if len(layers) > 1 else df
        ).drop(LAYER)
