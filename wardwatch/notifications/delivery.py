"""Send notification emails from the executors with at-most-once delivery.

Each email is claimed in the delivery log before sending, and its outcome is logged afterwards. If
a run or task fails in between, the outcome is unknown. The email is then retried only if the
transport is idempotent; otherwise it is logged as failed for staff to follow up. If the connection
could not be opened, the email was definitely not sent and is retried on the next run.
"""

import smtplib
import ssl
import sys
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass, field
from email.header import Header
from email.message import Message
from email.mime.text import MIMEText
from email.utils import formatdate
from typing import ClassVar, Protocol

import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr, lit

from wardwatch.notifications import documents
from wardwatch.notifications.policy import Audience
from wardwatch.runtime import materialize
from wardwatch.sources.named_files import NamedFiles
from wardwatch.sources.table import Table

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DELIVERY_COLUMNS = (
    "mail_id",
    "patient_id",
    "sent_at",
    "alert_type",
    "alert_severity",
    "recipient_email",
    "subject",
    "status",
    "error_message",
)
UNKNOWN_OUTCOME_MESSAGE = (
    "Interrupted while sending; not sent again, because it may have arrived."
)
CONNECTION_ERROR_PREFIX = "No connection; the next run tries again: "

_MAIL_KEY_SQL = "to_json(struct(patient_id, unix_micros(sent_at), recipient_email))"

SendFunction = Callable[[str, Message], None]


class Transport(Protocol):
    """An email delivery backend. Instances are serialized to the executors."""

    discards_repeats: bool

    def connect(self) -> AbstractContextManager[SendFunction]:
        """Open a connection and yield a `send(mail_id, message)` function that raises on failure."""


@dataclass(frozen=True)
class PickupFolderTransport:
    """Writes each email as an `.eml` file to the shared folder at `uri` for a mail relay."""

    uri: str
    discards_repeats: ClassVar[bool] = True

    @contextmanager
    def connect(self) -> Iterator[SendFunction]:
        folder = NamedFiles(self.uri)
        yield lambda mail_id, message: folder.add(f"{mail_id}.eml", message.as_bytes())


@dataclass(frozen=True)
class SmtpTransport:
    """Sends email through an SMTP server."""

    host: str
    port: int = 587
    user: str = ""
    password: str = field(default="", repr=False)
    use_tls: bool = True
    timeout_seconds: float = 10
    discards_repeats: ClassVar[bool] = False

    @contextmanager
    def connect(self) -> Iterator[SendFunction]:
        with smtplib.SMTP(self.host, self.port, timeout=self.timeout_seconds) as server:
            if self.use_tls:
                server.starttls(context=ssl.create_default_context())
            if self.user:
                server.login(self.user, self.password)
            yield lambda _, message: server.send_message(message)


def deliver(
    notifications_df: DataFrame,
    audience: Audience,
    transport: Transport,
    sender: str,
    log_table: Table,
) -> DataFrame:
    """Email each notification to every distinct address and return the delivery log."""
    addresses = lit(sorted({address for _, address in audience.addresses})).cast(
        "array<string>"
    )
    mails_df = (
        documents.render(notifications_df)
        .withColumn("recipient_email", explode(addresses))
        .selectExpr(
            "*",
            f"sha2({_MAIL_KEY_SQL}, 256) AS mail_id",
            "'sending' AS status",
            "'' AS error_message",
        )
        .selectExpr(*DELIVERY_COLUMNS, "body", "false AS claimed_before")
    )
    if log_table.exists():
        log_df = log_table.read().selectExpr(
            "mail_id", "status AS logged", "error_message AS cause"
        )
        mails_df = (
            mails_df.join(log_df, "mail_id", "left")
            .filter(
                f"logged IS NULL OR logged = 'sending' OR startswith(cause, '{CONNECTION_ERROR_PREFIX}')"
            )
            .withColumn("claimed_before", expr("logged <=> 'sending'"))
        )
    mails_df = materialize(mails_df)
    claims_df = mails_df.selectExpr(*DELIVERY_COLUMNS)
    log_table.upsert(claims_df)

    def send_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        is_retry = TaskContext.get().attemptNumber() > 0
        for batch in batches:
            errors = send_all(batch.to_pylist(), transport, sender, is_retry)
            error_array = pa.array(errors, pa.string())
            yield batch.select(["mail_id"]).append_column("error_message", error_array)

    outgoing_df = mails_df.select(
        "mail_id", "recipient_email", "subject", "body", "claimed_before"
    )
    results_df = materialize(
        outgoing_df.mapInArrow(send_partition, "mail_id string, error_message string")
    )
    updates_df = claims_df.drop("error_message").join(results_df, "mail_id")
    status = expr("IF(error_message = '', 'sent', 'failed')")
    return log_table.upsert(updates_df.withColumn("status", status)).read()


def send_all(
    mails: list[dict], transport: Transport, sender: str, is_retry: bool
) -> list[str]:
    """Send emails over one connection. Return an error message for each, or '' on success."""
    errors = {
        mail["mail_id"]: UNKNOWN_OUTCOME_MESSAGE
        for mail in mails
        if (is_retry or mail["claimed_before"]) and not transport.discards_repeats
    }
    pending = {mail["mail_id"]: mail for mail in mails if mail["mail_id"] not in errors}
    try:
        with transport.connect() as send:
            for mail_id, mail in pending.items():
                errors[mail_id] = _try_send(send, mail, sender)
    except OSError as error:
        errors = dict.fromkeys(pending, f"{CONNECTION_ERROR_PREFIX}{error!r}") | errors
    return [errors[mail["mail_id"]] for mail in mails]


def _try_send(send: SendFunction, mail: dict, sender: str) -> str:
    try:
        message = MIMEText(mail["body"], "html", "utf-8")
        message["Message-ID"] = f"<{mail['mail_id']}@{sender.rpartition('@')[2]}>"
        message["Date"] = formatdate()
        message["From"] = sender
        message["To"] = mail["recipient_email"]
        message["Subject"] = Header(" ".join(mail["subject"].splitlines()), "utf-8")
        send(mail["mail_id"], message)
    except Exception as error:
        return repr(error)
    return ""
