"""Find data files that are no longer referenced after a rewrite."""

from feedsift.sinks.tables import Database


def list_superseded_files(database: Database, table_name: str) -> list[str]:
    """Return the URIs of a table's unreferenced files. Call only while no job is writing to it.

    These files still contain rows from before a delete, merge or compaction. Jobs never delete files
    written by an earlier run, so the table owner must do so once no query can be reading them.
    """
    table_name = table_name.lower()
    database.finish_loads(table_name)
    df = database.read(table_name)
    folder = database.data_folder(table_name)
    if not database.files.exists(folder):
        return []
    reader = database.spark.read.schema(df.schema).option("recursiveFileLookup", True)
    return sorted(set(reader.parquet(folder).inputFiles()) - set(df.inputFiles()))
