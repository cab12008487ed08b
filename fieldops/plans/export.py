"""Export of snapshot rows: temporal columns as text and one JSON object per row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldops.functions.temporal import timestamp_text

TEMPORAL_COLUMNS = ("data_agendamento", "data_abertura_os", "hora_abertura_os", "data_finalizacao_os")


def temporal_to_text(df: DataFrame) -> DataFrame:
    """The four date and time columns as text; NULL stays NULL (never 'None' or 'NaT')."""
    return df.withColumns(
        {
            "data_agendamento": timestamp_text("data_agendamento"),
            "data_abertura_os": F.date_format("data_abertura_os", "yyyy-MM-dd"),
            "hora_abertura_os": F.col("hora_abertura_os").cast("string"),
            "data_finalizacao_os": timestamp_text("data_finalizacao_os"),
        }
    )


def export_json_records(df: DataFrame, exclude: tuple[str, ...] = ("snapshot_date",)) -> DataFrame:
    """Column ``json``: one object per row with every column but ``exclude``, NULLs as JSON null."""
    rows = temporal_to_text(df)
    members = [F.col(c) for c in rows.columns if c not in exclude]
    return rows.select(
        F.to_json(F.struct(*members), {"ignoreNullFields": "false"}).alias("json")
    )
