"""Generate ready-to-send email files with each owner's archive attached. No email is sent."""

import io
import time
from collections.abc import Iterator
from functools import partial
from typing import BinaryIO

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull, when

from quizcrate.formats import mail
from quizcrate.functions.accounts import format_path
from quizcrate.operators.files import flat_map, spread
from quizcrate.runtime import materialize, scratch_tables
from quizcrate.sinks.runs import Run
from quizcrate.sinks.transcoding import Codec, transcode
from quizcrate.sources.archives import describe_archives
from quizcrate.storage import Folder, Location

OUTBOX = "outbox"
SLICE_BYTES = 16 << 20
_ENCODING = Codec(mail.encode_lines, mail.BYTES_PER_LINE, mail.LINE_LENGTH)
_DRAFT_SCHEMA = (
    "source string, start long, length long, target string, head binary, tail binary"
)
_HEADER_SCHEMA = "path string, message_bytes long, recipient string, attachment_name string, start long"


def write_delivery_messages(
    deliveries: DataFrame,
    output: Location,
    letter: mail.MessageTemplate = mail.DEFAULT_MESSAGE_TEMPLATE,
    slice_bytes: int | None = SLICE_BYTES,
) -> DataFrame:
    """Write ``outbox/<username>.eml`` for each row of ``delivery_list`` with an address, attaching its archive.

    ``output`` must contain a finished export. Once complete, the new outbox fully replaces any previous one.
    Archives larger than ``slice_bytes`` are encoded in parallel; pass None if the mount allows one writer per file.
    Publishes and returns ``messages``: ``(user_id, status, path)``, where status is ``written`` or ``unreachable``.
    """
    run = Run.begin(output)
    path = when(isnotnull("address"), format_path(f"{OUTBOX}/{{}}.eml", "username"))
    delivery_plan = run.save("deliveries", deliveries.withColumn("path", path))
    recipients = spread(
        delivery_plan.filter("path IS NOT NULL").select(
            "path", "address", "username", "archive"
        ),
        "path",
    )
    drafts = flat_map(
        recipients,
        partial(_build_draft, run.output, letter, time.time()),
        _DRAFT_SCHEMA,
    )
    transcode(
        drafts, run.output, run.output / run.own("staged"), _ENCODING, slice_bytes
    )
    run.release(OUTBOX)
    status = "nvl2(path, 'written', 'unreachable') AS status"
    return run.publish("messages", delivery_plan.selectExpr("user_id", status, "path"))


def _build_draft(
    output: Folder,
    letter: mail.MessageTemplate,
    timestamp: float,
    path: str,
    address: str,
    username: str,
    archive: str,
) -> Iterator[tuple]:
    if (length := output.size(archive)) is None:
        raise FileNotFoundError(
            f"There is no archive {output / archive}; finish the export first"
        )
    yield archive, 0, length, path, letter.head(
        address, f"{username}.zip", timestamp
    ), mail.CLOSING_BOUNDARY


class _AttachmentFolder(Folder):
    """Folder view that exposes each message as its decoded attachment, with a read buffer of ``buffer_size`` bytes."""

    def __init__(self, location: Location, buffer_size: int) -> None:
        super().__init__(location)
        self._block_bytes = buffer_size

    def __reduce__(self) -> tuple:
        return _AttachmentFolder, (self.uri, self._block_bytes)

    def open(self, relative: str = "") -> BinaryIO:
        return io.BufferedReader(
            mail.Attachment(super().open(relative)), self._block_bytes
        )

    def size(self, relative: str = "") -> int:
        with self.open(relative) as attachment:
            return attachment.seek(0, io.SEEK_END)


def describe_messages(
    messages: DataFrame, output: Location, slice_bytes: int | None = None
) -> DataFrame:
    """Add metadata read from the message at each ``path`` and its decoded attachment, or nulls for a null path.

    Attachments are decoded on read, at least ``slice_bytes`` at a time, and large ones are split across tasks.
    """
    attachments = _AttachmentFolder(output, slice_bytes or io.DEFAULT_BUFFER_SIZE)
    paths = spread(messages.select("path").dropna(), "path")
    with scratch_tables(messages.sparkSession) as checkpoint:
        headers = checkpoint(
            flat_map(
                paths, partial(_read_message_header, Folder(output)), _HEADER_SCHEMA
            )
        )
        metadata = materialize(
            headers.join(describe_archives(headers, attachments), "path")
        )
    metadata_cols = [
        "recipient",
        "attachment_name",
        "n_records",
        "n_images",
        "image_bytes",
        "message_bytes",
    ]
    written = messages.join(metadata, "path").select(*messages.columns, *metadata_cols)
    return written.unionByName(
        messages.filter("path IS NULL"), allowMissingColumns=True
    )


def _read_message_header(output: Folder, path: str) -> Iterator[tuple]:
    with output.open(path) as message:
        yield path, output.size(path), *mail.read_header(message)
