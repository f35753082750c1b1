"""A search client for tests that keeps documents as files in a folder."""

from __future__ import annotations

import json
import os


class FolderIndex:
    """An index kept as JSON-lines files under ``folder``."""

    def __init__(self, folder: str):
        self.folder = folder

    def bulk(self, docs: list[tuple[str, dict]], batch: str, part: int, chunk: int) -> None:
        os.makedirs(self.folder, exist_ok=True)
        path = os.path.join(self.folder, f"batch-{int(batch):012d}-part-{part:05d}-{chunk:05d}.jsonl")
        tmp = path + ".tmp"
        with open(tmp, "w", encoding="utf-8") as fh:
            for doc_id, doc in docs:
                fh.write(json.dumps({"_id": doc_id, "_source": doc}, ensure_ascii=False) + "\n")
        os.replace(tmp, path)

    def read(self) -> dict[str, dict]:
        """Current documents by id (later batches win)."""
        out: dict[str, dict] = {}
        if not os.path.isdir(self.folder):
            return out
        for name in sorted(os.listdir(self.folder)):
            if name.endswith(".jsonl"):
                with open(os.path.join(self.folder, name), encoding="utf-8") as fh:
                    for line in fh:
                        rec = json.loads(line)
                        out[rec["_id"]] = rec["_source"]
        return out
