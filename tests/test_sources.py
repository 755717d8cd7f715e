"""Sources and sinks: exported answers, JSON records, CSV scans and remote requests."""

import json
import os
import uuid

import pytest

from clinispark.operators import cleaning as C
from clinispark.plans import jobs
from clinispark.plans.tables import clean_tables
from clinispark.schemas import ORD
from clinispark.sources.store import DocumentStore, Registry, lookup_compositions
from clinispark.sources.tables import read_csv


def test_csv_scan_by_header(spark, scratch):
    # A made-up CSV whose columns are not in schema order, with a quoted comma.
    path = f"{scratch}/patients.csv"
    with open(path, "w") as fh:
        fh.write('dod,anchor_age,gender,subject_id\n,52,"F",1\nNA,30," m ",2\n2150-01-01,140,M,3\n')
    raw = read_csv(spark, path, C.RAW_PATIENT_COLUMNS, null_tokens=("", "NA"))
    out = C.clean_patients(raw)
    assert sorted((r.patient_id, r.gender, r.age) for r in out.collect()) == [(1, "F", 52),
                                                                           (2, "M", 30)]
    assert ORD in raw.columns


class Server:
    """A made-up server that notes each request in a folder; busy twice, and it refuses bad documents."""

    def __init__(self, folder, busy=2):
        self.folder, self.busy, self.calls = folder, busy, {}

    def send(self, method, url, body, headers, timeout):
        key = (url, body)
        self.calls[key] = self.calls.get(key, 0) + 1
        if body and b'"bad"' in body:
            return 400, {}, b"invalid composition " * 50
        if self.calls[key] <= self.busy:
            return 503, {}, b"busy"
        uid = uuid.uuid4().hex
        with open(f"{self.folder}/{uid}", "w") as note:
            note.write(f"{method} {url}")
        if method == "PUT":
            return 201, {"Location": f"{url}-returned"}, b""
        return 201, {"ETag": f'"{uid}::node::1"'}, b""

    def requests(self):
        return sorted(open(os.path.join(self.folder, f)).read() for f in os.listdir(self.folder))


def test_remote_load_posts_under_returned_ids_and_only_once(spark, sf001, scratch):
    ct = clean_tables(spark, sf001)
    registry = Registry(snapshot=f"{sf001}/ehr_registry.parquet", appended=f"{scratch}/registry")
    store = DocumentStore(snapshot=f"{sf001}/ehr_compositions.parquet", appended=f"{scratch}/documents")
    known = {r.ehr_id for r in registry.read(spark).collect()}
    os.makedirs(f"{scratch}/requests")
    server = Server(f"{scratch}/requests", busy=0)
    receipts = jobs.load_remote(spark, ct, registry, store, "http://server.invalid", server)
    posted = receipts.collect()
    receipts.count()
    requests = server.requests()
    created = [x for x in requests if x.startswith("PUT")]
    assert posted and created and len(requests) == len(created) + len(posted) == len(set(requests)) + (
        len(posted) - len({(r.ehr_id) for r in posted}))
    assert all(r.ehr_id in known or r.ehr_id.endswith("-returned") for r in posted)
    assert any(r.ehr_id.endswith("-returned") for r in posted)
    again = jobs.load_remote(spark, ct, registry, store, "http://server.invalid", server)
    assert again.count() == 0 and len(server.requests()) == len(requests)


class TaskLost(BaseException):
    """Ends a task as a lost executor would: no receipt is written."""


class ForgetfulServer(Server):
    """A made-up server that keeps one document per request and can answer for it; some answers never arrive."""

    def __init__(self, folder, loss):
        super().__init__(folder, busy=0)
        self.loss = loss

    def send(self, method, url, body, headers, timeout):
        if url.endswith("/query/aql"):
            asked = json.loads(body)["query_parameters"]
            known = [f for f in os.listdir(self.folder) if open(f"{self.folder}/{f}").read().endswith(
                f"/ehr/{asked['ehr_id']}/composition")]
            return 200, {}, json.dumps({"rows": [[f"{f}::node::1"] for f in known]}).encode()
        answer = super().send(method, url, body, headers, timeout)
        if "/ehr/e2/" in url and self.loss:
            raise self.loss("after the document arrived")
        return answer


def test_lookup_compositions(spark):
    store = spark.createDataFrame(
        [("e1", "c1", "t", "x"), ("e1", "c2", "t", "y"), ("e2", "c3", "u", "z")],
        "ehr_id string, composition_id string, template_id string, composition string")
    asked = spark.createDataFrame([("e1", "c1"), ("e1", "c1"), ("e1", "c3"), ("e1", None), ("e9", None), (None, "c1")],
                                  "ehr_id string, requested_id string")
    got = sorted(tuple(str(x) for x in r[:3]) for r in lookup_compositions(store, asked).collect())
    assert got == [("e1", "None", "c1"), ("e1", "None", "c2"), ("e1", "c1", "c1"), ("e1", "c3", "None"),
                   ("e9", "None", "None")]
