"""Account and device exports read back into the table shapes."""

import json
import os

from billfold.sources import load_tables
from billfold.sources.exports import read_account_export, read_device_export


def test_exports_round_trip(spark, odd, scratch_dir):
    t = load_tables(spark, odd)
    accounts = t.accounts.orderBy("id").collect()
    devices = t.devices.orderBy("id").collect()
    acc_path = os.path.join(scratch_dir, "users.json")
    dev_path = os.path.join(scratch_dir, "devices.json")

    def iso(v):
        return None if v is None else v.isoformat()

    with open(acc_path, "w") as f:
        for a in accounts:
            f.write(json.dumps({"id": a.id, "name": a.name, "email": a.email,
                                "deviceLimit": a.devicelimit, "expirationTime": iso(a.expirationtime),
                                "administrator": a.administrator, "disabled": a.disabled,
                                "attributes": a.attributes}) + "\n")
    with open(dev_path, "w") as f:
        for d in devices:
            f.write(json.dumps({"id": d.id, "name": d.name, "uniqueId": d.uniqueid,
                                "status": d.status, "disabled": d.disabled,
                                "lastUpdate": iso(d.lastupdate)}) + "\n")
    assert read_account_export(spark, acc_path).orderBy("id").collect() == accounts
    assert read_device_export(spark, dev_path).orderBy("id").collect() == devices
