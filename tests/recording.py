"""Stand-in clients for key-value and search stores, made up for the tests.

They append every call as a JSON line to a folder (tasks run in other
processes), so a test can replay the calls and read the final state.
"""

from __future__ import annotations

import json
import os
import time
import uuid


class RecordingHash:
    def __init__(self, folder):
        self.path = os.path.join(folder, f"hash-{uuid.uuid4().hex}.jsonl")

    def hset(self, name, mapping):
        with open(self.path, "a") as f:
            f.write(json.dumps({"t": time.time_ns(), "name": name, "mapping": mapping}) + "\n")

    def close(self):
        pass


class RecordingIndex:
    def __init__(self, folder):
        self.path = os.path.join(folder, f"index-{uuid.uuid4().hex}.jsonl")

    def bulk(self, index, actions):
        with open(self.path, "a") as f:
            for doc_id, doc in actions:
                f.write(json.dumps({"t": time.time_ns(), "index": index, "id": doc_id, "doc": doc}) + "\n")


def _calls(folder, prefix):
    calls = []
    for name in os.listdir(folder):
        if name.startswith(prefix):
            with open(os.path.join(folder, name)) as f:
                calls.extend(json.loads(line) for line in f)
    return sorted(calls, key=lambda c: c["t"])


def hash_state(folder):
    state = {}
    for c in _calls(folder, "hash-"):
        state.setdefault(c["name"], {}).update(c["mapping"])
    return state


def index_state(folder):
    docs, puts = {}, 0
    for c in _calls(folder, "index-"):
        docs.setdefault(c["index"], {})[c["id"]] = json.loads(c["doc"])
        puts += 1
    return docs, puts
