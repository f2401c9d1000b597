"""Tests that parse generated emails with the standard library. All names and addresses are synthetic."""

import base64
import io
import random
from email import message_from_string, policy
from pathlib import Path

import pytest

from quizcrate.formats import mail
from quizcrate.jobs import messages, queries
from quizcrate.jobs.messages import describe_messages, write_delivery_messages
from quizcrate.runtime import create_literal_table, materialize, shared_folder
from tests.helpers import read_files, write_zip

DELIVERY_SCHEMA = "user_id string, username string, address string, archive string"


def parse_message(message: bytes):
    return message_from_string(message.decode(), policy=policy.default)


@pytest.mark.parametrize(
    "address",
    ["a@b.example", 'a,"b(@c.example', ".é@ü.example", "a@b,c", "a@[192.0.2.1]"],
)
@pytest.mark.parametrize(
    "name", [' "a b";%41\'.zip', "名" * 83 + ".zip"], ids=["quotes", "long"]
)
def test_address_and_filename_round_trip_with_single_recipient(address, name):
    header = mail.MessageTemplate(subject="Ihre Übungen").head(address, name, 0)
    assert mail.read_header(io.BytesIO(header + mail.CLOSING_BOUNDARY)) == (
        address,
        name,
        len(header),
    )
    message = parse_message(header + mail.CLOSING_BOUNDARY)
    assert len(message["To"].addresses) == 1 and message["Subject"] == "Ihre Übungen"


def test_rejects_header_injection_in_subject():
    with pytest.raises(ValueError):
        mail.MessageTemplate(subject="a\nBcc: b@c.example").head(
            "a@b.example", "a.zip", 0
        )


def test_slices_reassemble_into_archive_and_rerun_removes_stale_messages(
    spark, tmp_path
):
    write_zip(
        tmp_path / "a.zip",
        {"items.json": "[]", "images/a-1.png": random.Random(0).randbytes(5000)},
    )
    rows = [
        ("u1", '_é "x"', "a@b.example", "a.zip"),
        ("u2", "bo", "a@b.example", "a.zip"),
    ]
    write_delivery_messages(
        create_literal_table(spark, rows, DELIVERY_SCHEMA), tmp_path, slice_bytes=None
    )
    unsliced_files = read_files(tmp_path / "outbox")
    rows[1] = ("u2", "bo", None, "a.zip")
    written_df = write_delivery_messages(
        create_literal_table(spark, rows, DELIVERY_SCHEMA), tmp_path, slice_bytes=300
    )
    sliced_files = read_files(tmp_path / "outbox")
    assert len(unsliced_files) == 2 and list(sliced_files) == ['_é "x".eml']
    for name, message in [*unsliced_files.items(), *sliced_files.items()]:
        (attachment,) = parse_message(message).iter_attachments()
        assert attachment.get_filename() == name.replace(".eml", ".zip")
        assert attachment.get_content() == (tmp_path / "a.zip").read_bytes()
    summary_df = describe_messages(written_df, tmp_path, slice_bytes=300).select(
        "user_id", "status", "image_bytes"
    )
    assert sorted(summary_df.collect()) == [
        ("u1", "written", 5000),
        ("u2", "unreachable", None),
    ]


@pytest.mark.parametrize("size", [0, 1, 55, 56, 57, 58, 114, 1000])
def test_attachment_supports_random_access_reads(size):
    data = random.Random(size).randbytes(size)
    assert mail.encode_lines(data) == base64.encodebytes(data).replace(b"\n", b"\r\n")
    message = (
        mail.MessageTemplate().head("a@b.example", "a.zip", 0)
        + mail.encode_lines(data)
        + mail.CLOSING_BOUNDARY
    )
    with mail.Attachment(io.BytesIO(message)) as attachment:
        assert attachment.seek(0, io.SEEK_END) == size
        for offset in range(size + 2):
            attachment.seek(offset)
            assert attachment.read(60) + attachment.read() == data[offset:]


def test_describe_messages_does_not_copy_attachments(spark, tmp_path, monkeypatch):
    shared_dir = Path(shared_folder(spark).path())
    copies = []

    def materialize_spy(df):
        copies.append(list(shared_dir.rglob("lone.eml")))
        return materialize(df)

    monkeypatch.setattr(messages, "materialize", materialize_spy)
    write_zip(tmp_path / "a.zip", {"items.json": '[{"item_id":"r1"}]'})
    deliveries_df = create_literal_table(
        spark, [("u1", "lone", "a@b.example", "a.zip")], DELIVERY_SCHEMA
    )
    written_df = write_delivery_messages(deliveries_df, tmp_path)
    assert describe_messages(written_df, tmp_path).first().n_records == 1
    assert copies == [[]]
