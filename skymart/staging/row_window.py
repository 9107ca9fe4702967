"""Filter each year's flight file by row position for partial loads."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skymart.operators.ordering import with_position


@dataclass(frozen=True)
class RowWindow:
    """The first `max_rows` rows of a file, minus the inclusive position range `excluded`.

    Positions are zero-based and assigned before any flight is filtered out.
    """

    max_rows: int | None = None
    excluded: tuple[int, int] | None = None

    def apply(self, flights: DataFrame) -> DataFrame:
        """Return the flights inside the window, with their position in `row_pos`."""
        indexed_df = with_position(
            flights,
            "row_pos",
            within="source_year",
            by="record_id",
            below=self.max_rows,
        )
        return (
            indexed_df.filter(~F.col("row_pos").between(*self.excluded))
            if self.excluded
            else indexed_df
        )


# Row limit and excluded positions for a standard partial load.
PARTIAL_LOAD = RowWindow(max_rows=1_450_000, excluded=(218_995, 219_005))
