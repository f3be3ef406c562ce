"""Send the patch requests in an outbox to the receiver."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from datetime import UTC, datetime
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from shelfcast.functions.masking import MASK
from shelfcast.schemas import DELTA_RESPONSES
from shelfcast.storage import folders
from shelfcast.storage.tables import materialize_to_storage
from shelfcast.storage.task_io import iter_rows, open_filesystem
from shelfcast.web import HttpClient, build_json_request, shop_variable

URL_ENV_VAR = "SHELFCAST_PATCH_URL"
TOKEN_ENV_VAR = "SHELFCAST_PATCH_TOKEN"

_READ_BUFFER_BYTES = 1 << 20


@dataclass(frozen=True)
class Receiver:
    """Per-shop endpoint URL and auth token for patch requests. Shops missing either are skipped."""

    url: Callable[[int], str | None] = field(
        default=partial(shop_variable, URL_ENV_VAR)
    )
    token: Callable[[int], str | None] = field(
        default=partial(shop_variable, TOKEN_ENV_VAR)
    )
    client: HttpClient = field(default_factory=HttpClient)


@dataclass(frozen=True)
class _Payload:
    """A request body streamed from its file, which is reopened for every attempt."""

    outbox: fs.FileSystem
    path: str

    def __iter__(self) -> Iterator[bytes]:
        with self.outbox.open_input_stream(self.path) as stream:
            yield from iter(partial(stream.read, _READ_BUFFER_BYTES), b"")


def send_requests(
    requests: DataFrame, outbox_folder: str, receiver: Receiver, push_id: int
) -> DataFrame:
    """Send the requests listed by ``write_outbox`` and return one row per attempt for ``summarize_push_outcomes``.

    Shops are processed in parallel. Each shop's requests are sent in order, because its first failed request
    must stop the rest. Idempotency keys make duplicate requests from task retries safe.
    """
    spark = requests.sparkSession
    send_partition = partial(
        _send_all, outbox=folders.qualify_path(spark, outbox_folder), receiver=receiver
    )
    pending_requests = requests.withColumns(
        {"push_id": F.lit(push_id), "variant_count": F.col("variants")}
    )
    requests_by_shop = pending_requests.repartition(
        spark.sparkContext.defaultParallelism, "shop_id"
    )
    responses = requests_by_shop.sortWithinPartitions("shop_id", "chunk_no").mapInArrow(
        send_partition, DELTA_RESPONSES
    )
    return materialize_to_storage(responses, "responses")


def _send_all(
    batches: Iterator[pa.RecordBatch], outbox: str, receiver: Receiver
) -> Iterator[pa.RecordBatch]:
    outbox_fs = open_filesystem(outbox)
    schema = to_arrow_schema(DELTA_RESPONSES)
    for shop_id, chunks in groupby(iter_rows(batches), itemgetter("shop_id")):
        for attempt in _push(shop_id, chunks, outbox_fs, receiver):
            yield pa.RecordBatch.from_pylist([attempt], schema)


def _push(
    shop_id: int, chunks: Iterable[dict], outbox: fs.FileSystem, receiver: Receiver
) -> Iterator[dict]:
    url = receiver.url(shop_id)
    token = receiver.token(shop_id)
    if not (url and token):
        return
    for chunk in chunks:
        request = build_json_request(
            "PATCH",
            url,
            _Payload(outbox, chunk["path"]),
            {"Authorization": f"Bearer {token}"},
        )
        request.add_header(
            "Content-Length", str(outbox.get_file_info(chunk["path"]).size)
        )
        request.add_header("Idempotency-Key", chunk["idempotency_key"])
        for attempt, (status, body) in enumerate(
            receiver.client.attempts(request), start=1
        ):
            response = {
                "http_status": status,
                "body": body and body.replace(token, MASK),
            }
            yield chunk | response | {"attempt": attempt, "sent_at": datetime.now(UTC)}
        if status != 200:
            return
