"""End-to-end tests of the upload commands on the local filesystem, including reruns."""

import csv
import hashlib
import json
from pathlib import Path

import pytest

from seqferry.cli import main
from seqferry.jobs.decontaminate import decontaminate
from seqferry.sinks.tables import StoredTable
from seqferry.sources.manifests import read_manifest_files
from seqferry.sources.uploads import Uploads
from tests.builders import (
    COUNTRIES,
    HOST,
    RECEIVED_AT,
    TARGET,
    make_bam_file,
    make_bam_record,
    make_csv_bytes,
    make_gzipped_fastq,
    make_genome,
    other_strand,
    sample,
    table,
    write_tree,
)
from tests.checks import to_multiset, get_file_mtimes, read_lines

INPUT_FILES = {
    "north lab/upload.csv": make_csv_bytes(
        sample("ann", fastq2="raw/other_2.fastq.gz"), sample("bob", run_number="")
    ),
    "north lab/ann_1.fastq.gz": make_gzipped_fastq(
        HOST[:150], TARGET[:150], HOST[300:450]
    ),
    "north lab/raw/other_2.fastq.gz": make_gzipped_fastq(
        HOST[150:300], TARGET[150:300], TARGET[300:450]
    ),
    "north lab/bob_1.fastq.gz": make_gzipped_fastq(TARGET[500:800]),
    "north lab/bob_2.fastq.gz": make_gzipped_fastq(TARGET[800:1100]),
    "north lab/raw/forgotten.bam": b"",
    "aligned/upload.csv": make_csv_bytes(sample("cat", "bam", tags="ward")),
    "aligned/cat.bam": make_bam_file(
        make_bam_record("b", 65, HOST[:150]),
        make_bam_record("a", 129 + 16, other_strand(TARGET[200:350])),
        make_bam_record("b", 129, HOST[150:300]),
        make_bam_record("a", 65, TARGET[:150]),
    ),
    "all_host/upload.csv": make_csv_bytes(
        sample("dan", "single"), sample("eve", "single")
    ),
    "all_host/dan.fastq.gz": make_gzipped_fastq(TARGET[:400]),
    "all_host/eve.fastq.gz": make_gzipped_fastq(HOST[:400]),
    "faulty/empty_file.csv": make_csv_bytes(
        sample("fay", "bam", tags="ward"),
        sample("gil", "bam", tags="ward", bam="../aligned/cat.bam"),
    ),
    "faulty/fay.bam": b"",
    "faulty/latin.csv": "sample_name\né\n".encode("latin-1"),
    "faulty/nothing.csv": b"",
}
ISO_CODES = {
    "iso_3166-1.json": {
        "3166-1": [
            {"alpha_3": a3, "alpha_2": a2, "name": name}
            for a3, a2, name, _ in COUNTRIES
        ]
    },
    "iso_3166-2.json": {
        "3166-2": [
            subdivision
            for *_, subdivisions in COUNTRIES
            for subdivision in subdivisions
        ]
    },
}


class Lab:
    """Test harness that creates an uploads folder and runs CLI commands against it."""

    def __init__(self, spark, root: Path, files: dict[str, bytes] = INPUT_FILES):
        self.spark = spark
        self.root = root
        self.output = root / "out"
        self.uploads = write_tree(root / "uploads", files)
        write_tree(
            root,
            {name: json.dumps(content).encode() for name, content in ISO_CODES.items()},
        )
        self.target = write_tree(
            root / "target", {"target.fa": f">t\n{TARGET}\n".encode()}
        )

    def run(self, command: str, *options, exit_status: int = 0) -> None:
        args = [
            command,
            self.uploads,
            "--output",
            self.output,
            "--countries",
            self.root,
            *options,
        ]
        assert main(list(map(str, args))) == exit_status

    def stored(self, name: str):
        return StoredTable(self.spark, self.output / name).read()

    def upload_ids(self) -> dict[str, int]:
        return {
            row.uri.split("/uploads/")[1]: row.upload_id
            for row in self.stored("uploads").collect()
        }

    def results(self, manifest_path: str, prefix: str = "") -> Path:
        current_folders = dict(self.stored(f"{prefix}current").collect())
        return self.output / prefix / current_folders[self.upload_ids()[manifest_path]]


@pytest.fixture
def lab(spark, tmp_path) -> Lab:
    return Lab(spark, tmp_path)


def read_csv(path: Path) -> list[dict]:
    return list(csv.DictReader(read_lines(path)))


def test_validate_rerun_overwrites_reports(lab):
    lab.run("validate")
    assert lab.stored("verdicts").filter("status = 'completed'").count() == 3
    lab.run(
        "validate",
        "--tags",
        write_tree(lab.root, {"tags.txt": b"ward \r\n"}) + "/tags.txt",
    )

    messages = dict(lab.stored("verdicts").select("upload_id", "messages").collect())
    assert {
        path: messages[upload_id] for path, upload_id in lab.upload_ids().items()
    } == {
        "north lab/upload.csv": ["tags do not validate"] * 2,
        "all_host/upload.csv": ["tags do not validate"] * 2,
        "aligned/upload.csv": [],
        "faulty/empty_file.csv": [
            "fay.bam is too small (< 100 bytes)",
            "../aligned/cat.bam does not exist",
        ],
        "faulty/latin.csv": ["upload CSV is not UTF-8"],
        "faulty/nothing.csv": ["no samples in upload CSV"],
    }
    assert lab.stored("violations").count() == 8
    documents = {
        int(path.stem): path.read_text()
        for path in (lab.output / "documents").glob("*.json")
    }
    assert documents == dict(
        lab.stored("verdicts").select("upload_id", "document").collect()
    )


def test_convert_writes_fastq_for_valid_bam_uploads(lab):
    lab.run("convert")
    upload_id = lab.upload_ids()["aligned/upload.csv"]
    assert set(get_file_mtimes(lab.output, "*.gz")) == {
        f"{upload_id}/cat_1.fastq.gz",
        f"{upload_id}/cat_2.fastq.gz",
    }
    assert read_lines(lab.output / f"{upload_id}/cat_2.fastq.gz")[:6] == [
        "@a/2",
        TARGET[200:350],
        "+",
        '"' * 150,
        "@b/2",
        HOST[150:300],
    ]


def test_decontaminate_writes_results_and_resumes_after_failed_upload_is_fixed(lab):
    lab.run("decontaminate", "--target", lab.target)
    upload_ids = lab.upload_ids()
    north_dir, failed_dir = (
        lab.results(f"{name}/upload.csv") for name in ("north lab", "all_host")
    )

    ann, bob = read_csv(north_dir / "sample_names.csv")
    assert [
        (row["local_sample_name"], row["assigned_run_number"]) for row in (ann, bob)
    ] == [("ann", "1"), ("bob", "")]
    r1_path = north_dir / f"{ann['assigned_sample_name']}.reads_1.fastq.gz"
    assert read_lines(r1_path) == [
        "@1/1",
        TARGET[:150],
        "+",
        "F" * 150,
        "@2/1",
        HOST[300:450],
        "+",
        "F" * 150,
    ]
    batch = json.loads((north_dir / "submission.json").read_text())["submission"][
        "batch"
    ]
    assert (batch["file_name"], batch["run_numbers"]) == (ann["assigned_batch"], [1])
    assert (
        batch["samples"][0]["pe_reads"]["r1_md5"]
        == hashlib.md5(r1_path.read_bytes()).hexdigest()
    )
    events = [
        json.loads(line)["decontamination"]
        for line in read_lines(north_dir / "progress.jsonl")
    ]
    assert [event["status"] for event in events] == [
        "started",
        "started",
        "completed",
        "completed",
    ] * 2
    assert (events[1]["file"], lab.output / events[2]["cleaned"]) == (
        "raw/other_2.fastq.gz",
        r1_path,
    )

    assert set(get_file_mtimes(failed_dir)) == {"submission.json", "progress.jsonl"}
    assert json.loads((failed_dir / "submission.json").read_text())["submission"] == {
        "status": "failure",
        "samples": [
            {"sample": "eve", "error": "eve.reads.fastq.gz is too small (< 100 bytes)"}
        ],
    }
    assert "completed" not in (failed_dir / "progress.jsonl").read_text()
    assert not (lab.output / str(upload_ids["faulty/empty_file.csv"])).exists()
    assert lab.stored("violations").count() == 4

    mtimes_before = get_file_mtimes(north_dir)
    write_tree(
        Path(lab.uploads),
        {"all_host/eve.fastq.gz": make_gzipped_fastq(TARGET[400:800])},
    )
    lab.run("decontaminate", "--target", lab.target)
    assert get_file_mtimes(north_dir) == mtimes_before
    assert (
        len(get_file_mtimes(lab.results("all_host/upload.csv"), "*.reads.fastq.gz"))
        == 2
    )
    completed_df = lab.stored("samples").filter("status = 'completed'")
    assert to_multiset(
        completed_df.select("sample_name", "reads_in", "reads_kept")
    ) == to_multiset(
        [("ann", 6, 4), ("bob", 2, 2), ("cat", 4, 2), ("dan", 1, 1), ("eve", 1, 1)]
    )


def make_single_end_upload(*names: str, folder: str = "") -> dict[str, bytes]:
    manifest = make_csv_bytes(*(sample(name, "single") for name in names))
    return {
        f"{folder}upload.csv": manifest,
        **{
            f"{folder}{name}.fastq.gz": make_gzipped_fastq(TARGET[:400])
            for name in names
        },
    }


def test_results_are_versioned_by_manifest_read_files_and_target(spark, tmp_path):
    lab = Lab(spark, tmp_path, make_single_end_upload("a", "b", "c"))

    def run_job(target: str = TARGET, **changed_files: bytes) -> tuple[Path, list]:
        write_tree(Path(lab.uploads), changed_files)
        uploads = Uploads.from_folder(
            spark, lab.uploads, table(spark, "countries", COUNTRIES)
        )
        rows = (
            decontaminate(uploads, make_genome(spark, target), lab.output)
            .orderBy("row_no")
            .collect()
        )
        results_dir = lab.output / lab.stored("current").first().folder
        entries = json.loads((results_dir / "submission.json").read_text())[
            "submission"
        ]["batch"]["samples"]
        assert [entry["name"] for entry in entries] == [
            row.assigned_sample_name for row in rows
        ]
        assert {entry["se_reads"]["uri"] for entry in entries} == set(
            get_file_mtimes(results_dir, "*.gz")
        )
        return results_dir, [(row.sample_name, row.reads_kept) for row in rows]

    initial_dir, initial_counts = run_job()
    mtimes_before = get_file_mtimes(initial_dir)
    assert run_job(**{"upload.csv": make_single_end_upload("a", "b")["upload.csv"]})[
        1
    ] == [("a", 1), ("b", 1)]
    assert run_job(
        **{"upload.csv": make_single_end_upload("a", "b", "c")["upload.csv"]}
    ) == (initial_dir, initial_counts)
    assert run_job(**{"a.fastq.gz": make_gzipped_fastq(TARGET[:400], TARGET[-400:])})[
        1
    ] == [("a", 2), ("b", 1), ("c", 1)]
    assert run_job(TARGET[:1000])[1] == initial_counts == [("a", 1), ("b", 1), ("c", 1)]
    assert get_file_mtimes(initial_dir) == mtimes_before


@pytest.mark.parametrize("command", ["decontaminate", "filter", "clean"])
def test_interrupted_run_resumes_without_rewriting_completed_wave(
    spark, tmp_path, monkeypatch, command
):
    files = {
        path: content
        for i in range(24)
        for path, content in make_single_end_upload("a", folder=f"{i}/").items()
    }
    lab = Lab(spark, tmp_path, files)
    table(spark, "genomes", [(1, "target", "t.fa", f">t\n{TARGET}")]).write.parquet(
        f"{tmp_path}/genomes.parquet"
    )
    options = {
        "decontaminate": ["--countries", str(tmp_path)],
        "filter": [],
        "clean": ["--platform", "Nanopore"],
    }
    args = [
        command,
        lab.uploads,
        "--output",
        str(lab.output),
        "--tables",
        str(tmp_path),
        *options[command],
    ]

    def upsert_then_fail(stored_table, df, original_upsert=StoredTable.upsert):
        original_upsert(stored_table, df)
        if not stored_table.uri.endswith("/uploads"):
            raise RuntimeError("stopped on purpose")

    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="stopped on purpose"
    ):
        patch.setattr(StoredTable, "upsert", upsert_then_fail)
        main([*args, "--wave-samples", "12"])
    mtimes_before = get_file_mtimes(lab.output, "*.gz")
    assert main(args) == 0
    assert 0 < len(mtimes_before) < 24 == len(get_file_mtimes(lab.output, "*.gz"))
    assert mtimes_before.items() <= get_file_mtimes(lab.output, "*.gz").items()


def test_corrupt_read_files_are_quarantined_without_blocking_other_uploads(
    spark, tmp_path, capsys
):
    # Synthetic files, deliberately truncated.
    truncated_files = {
        "aligned/cat.bam": make_bam_file(
            *(
                make_bam_record("r", 65, TARGET[start : start + 150])
                for start in range(100)
            )
        )[:-30],
        "north lab/raw/other_2.fastq.gz": INPUT_FILES["north lab/raw/other_2.fastq.gz"][
            :-9
        ],
    }
    lab = Lab(
        spark,
        tmp_path,
        INPUT_FILES | truncated_files | make_single_end_upload("a", folder="sound/"),
    )
    lab.run("convert")
    assert not get_file_mtimes(lab.output, "*.gz")
    assert to_multiset(lab.stored("quarantine").drop("upload_id")) == to_multiset(
        [("cat.bam", "bad_gzip")]
    )

    lab.run("decontaminate", "--target", lab.target)
    assert (
        f"6 rows in all, 5 of them failed. The whole result is in {lab.output}"
        in capsys.readouterr().out
    )
    assert {path.parent for path in lab.output.rglob("*.gz")} == {
        lab.results("sound/upload.csv")
    }
    quarantined_df = lab.stored("quarantine").drop("upload_id")
    assert to_multiset(quarantined_df) == to_multiset(
        [("cat.bam", "bad_gzip"), ("raw/other_2.fastq.gz", "bad_gzip")]
    )
    north_dir = lab.results("north lab/upload.csv")
    assert json.loads((north_dir / "submission.json").read_text())["submission"][
        "samples"
    ] == [{"sample": "ann", "error": "raw/other_2.fastq.gz cannot be read (bad_gzip)"}]
    assert "completed" not in (north_dir / "progress.jsonl").read_text()


def test_submit_writes_done_marker_last_and_only_after_all_files_are_uploaded(
    spark, lab
):
    upload_id = (
        read_manifest_files(spark, f"{lab.uploads}/north lab/upload.csv")
        .first()
        .upload_id
    )

    def log_calls(*calls) -> None:
        rows = [(hash(call), upload_id, RECEIVED_AT, *call) for call in calls]
        table(spark, "submit_calls", rows).write.parquet(
            f"{lab.root}/submit_calls.parquet", mode="append"
        )

    def submit(exit_status: int = 0) -> str:
        submit_options = [
            "--user",
            "kim",
            "--organisation",
            "North",
            "--bucket-name",
            "in",
            "--mapping-name",
            "ours.csv",
        ]
        lab.run(
            "submit",
            "--target",
            lab.target,
            "--logs",
            lab.root,
            *submit_options,
            exit_status=exit_status,
        )
        return lab.stored("outcomes").filter(f"upload_id = {upload_id}").first().outcome

    log_calls()
    assert submit(exit_status=1) == "no_ids"
    assert len(get_file_mtimes(lab.output / "requests")) == 2
    guids = {"ann": "g-1", "bob": "g-2"}
    digests = json.loads((lab.output / f"requests/{upload_id}.json").read_text())[
        "batch"
    ]["samples"]
    entries = [
        {"hash": digest, "guid": guid}
        for digest, guid in zip(digests, guids.values(), strict=True)
    ]
    log_calls(
        (
            "ids",
            None,
            None,
            None,
            200,
            json.dumps({"batch": {"guid": "S-1", "samples": entries}}),
        ),
        *(("file", "g-1", mate, 1, 200, None) for mate in (1, 2)),
        *(
            (call_type, None, None, None, 200, None)
            for call_type in ("metadata", "mark")
        ),
    )
    assert submit() == "files_pending"
    batch_dir = lab.output / "batches/S-1"
    staged_mtimes = get_file_mtimes(batch_dir, "*.gz")
    assert set(get_file_mtimes(batch_dir)) == {
        "submission.json",
        *(f"g-{n}.reads_{mate}.fastq.gz" for n in "12" for mate in "12"),
    }
    document = (batch_dir / "submission.json").read_text()
    assert document.endswith(
        '"bucket_name":"in","uploaded_by":"kim","organisation":"North"}}}'
    )
    assert "ann" not in document
    assert [
        hashlib.md5((batch_dir / f"g-{n}.reads_1.fastq.gz").read_bytes()).hexdigest()
        for n in "12"
    ] == digests
    mapping = read_csv(lab.output / f"mappings/{upload_id}/ours.csv")
    assert {
        row["local_sample_name"]: row["assigned_sample_name"] for row in mapping
    } == guids

    log_calls(*(("file", "g-2", mate, 2, 200, None) for mate in (1, 2)))
    assert submit() == "submitted"
    assert get_file_mtimes(batch_dir, "*.gz") == staged_mtimes
    assert (
        max(get_file_mtimes(batch_dir), key=get_file_mtimes(batch_dir).get)
        == "upload_done.txt"
    )


def test_watch_validates_each_manifest_once(lab):
    lab.run("watch", "--once")
    write_tree(
        Path(lab.uploads),
        {"aligned/again.csv": make_csv_bytes(sample("cat", "bam", host="cat"))},
    )
    lab.run("watch", "--once")
    assert to_multiset(lab.stored("verdicts").select("failed_stage")) == to_multiset(
        [(None,)] * 3 + [(0,), (0,), (1,), (2,)]
    )
    write_tree(Path(lab.uploads), {"later.csv": b""})
    lab.run("watch", "--once")
    assert (lab.stored("verdicts").count(), lab.stored("violations").count()) == (8, 6)


def test_missing_manifest_is_quarantined(spark, tmp_path):
    main(
        [
            "ingest",
            f"{tmp_path}/absent.csv",
            "--kind",
            "manifests",
            "--output",
            str(tmp_path),
        ]
    )
    assert StoredTable(spark, tmp_path / "samples").read().isEmpty()
    quarantined_df = (
        StoredTable(spark, tmp_path / "quarantine").read().select("path", "reason")
    )
    assert to_multiset(quarantined_df) == to_multiset([("absent.csv", "missing")])


def test_inventory_reports_unreferenced_files(lab):
    main(["inventory", lab.uploads, "--output", str(lab.output)])
    sizes = [
        len(content)
        for path, content in INPUT_FILES.items()
        if path.startswith("north") and ".csv" not in path
    ]
    with_unreferenced_df = (
        lab.stored("inventory").filter("n_unnamed > 0").drop("upload_id")
    )
    assert to_multiset(with_unreferenced_df) == to_multiset(
        [("north lab/upload.csv", 5, sum(sizes), 1, 1, 0)]
    )
