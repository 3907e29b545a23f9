SELECT * FROM {snapshots}
