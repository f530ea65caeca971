"""A block-sparse layout for word-by-class weights that packs many classes into each row.

Joining to one row per word and class fans out the input by the number of classes. Instead, each row
is a panel: one weight column (lane) per class for a block of consecutive classes, null where a
class lacks the word. Empty panels are omitted, so this scales to any number of words and classes.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

PANEL_COLUMN = "_panel"


@dataclass(frozen=True)
class PanelLayout:
    """Maps zero-based class indices to panels of at most `max_width` weight columns."""

    n_classes: int
    max_width: int

    @property
    def width(self) -> int:
        return max(min(self.n_classes, self.max_width), 1)

    @property
    def lanes(self) -> list[str]:
        """The names of a panel's weight columns, in class order."""
        return [f"_lane_{lane}" for lane in range(self.width)]

    def panel_of(self, class_index: Column) -> Column:
        return (class_index / self.width).cast("int")

    def pack(
        self, weights: DataFrame, class_col: str, weight_col: str, *extra_aggs: Column
    ) -> DataFrame:
        """Pivot (`word`, `class_col`, `weight_col`) rows into panels, also computing `extra_aggs`."""
        lanes = (
            F.max(when(col(class_col) % self.width == lane, col(weight_col))).alias(
                name
            )
            for lane, name in enumerate(self.lanes)
        )
        panel = self.panel_of(col(class_col)).alias(PANEL_COLUMN)
        return (
            weights.repartition("word").groupBy("word", panel).agg(*lanes, *extra_aggs)
        )
