"""Export clean bars as contract files in the loader's input format."""

import posixpath

from pyspark.sql import DataFrame

from barwright.functions.expressions import alias_exprs
from barwright.functions.fields import format_number
from barwright.functions.times import format_bar_time
from barwright.operators.chunked import pack_days
from barwright.operators.naming import FILE_EXTENSION
from barwright.schemas import OHLCV_FIELDS
from barwright.sources.folders import Folder
from barwright.sources.scratch import Scratch
from barwright.sources.task_files import assemble_files


def export_contract_files(bars: DataFrame, export_dir: str) -> None:
    """Write `<contract>.txt` for each contract, in time order, into the new folder `export_dir`.

    Lines are formatted, sorted and concatenated into daily chunks in parallel, so a file's writer
    task only streams finished chunks. The folder is published once every file is complete.
    """
    spark = bars.sparkSession
    target = Folder(spark, export_dir)
    if target.exists():
        raise FileExistsError(f"{export_dir} already exists")

    fields = ", ".join([format_bar_time("bar_time"), *map(format_number, OHLCV_FIELDS)])
    bars_by_day = pack_days(
        bars.select("*", *alias_exprs(line=f"concat_ws(';', {fields})")), "line"
    )
    chunks = bars_by_day.select(
        *alias_exprs(
            path=f"contract || '{FILE_EXTENSION}'",
            position="trade_date",
            content=r"cast(array_join(bars.line, '\n') || '\n' AS binary)",
        )
    )
    parent, name = posixpath.split(target.uri)
    with Scratch(spark, parent, "_draft") as staging:
        staging.create("files")
        assemble_files(chunks, f"{staging.uri}/files")
        Folder(spark, parent).publish(f"{staging.name}/files", name)
