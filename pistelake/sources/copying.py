"""Distributed byte-for-byte file copying on the executors."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pistelake.session import get_shuffle_partitions
from pistelake.sources.files import arrow_uri


def copy_files(files: DataFrame) -> int:
    """Copy each row's ``source`` to its ``target`` and return the number of files. A failed copy fails the job.

    Files are streamed through Arrow's file systems, which take their credentials from the executor's
    environment. Each target becomes visible only once fully written, and existing targets are skipped.
    """

    # Self-contained, so that executors need only pyarrow and not this package.
    def copy_partition(batches):
        import posixpath
        import shutil
        import uuid

        from pyarrow.fs import FileSystem

        for batch in batches:
            for file in batch.to_pylist():
                source_fs, source = FileSystem.from_uri(file["source"])
                target_fs, target = FileSystem.from_uri(file["target"])
                if target_fs.get_file_info(target).is_file:
                    continue
                target_fs.create_dir(parent := posixpath.dirname(target))
                # Write directly to object stores: uploads are invisible until closed, and a rename is another copy.
                write_path = (
                    target
                    if target_fs.type_name in ("s3", "gcs")
                    else f"{parent}/.{uuid.uuid4().hex}.pending"
                )
                with (
                    source_fs.open_input_stream(source, compression=None) as reader,
                    target_fs.open_output_stream(
                        write_path, compression=None
                    ) as writer,
                ):
                    shutil.copyfileobj(reader, writer, 8 << 20)
                if write_path != target:
                    target_fs.move(write_path, target)
            yield batch

    uris = files.select(
        *(
            arrow_uri(F.col(col_name)).alias(col_name)
            for col_name in ("source", "target")
        )
    )
    return (
        uris.repartition(get_shuffle_partitions(files.sparkSession))
        .mapInArrow(copy_partition, uris.schema)
        .count()
    )
