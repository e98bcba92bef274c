"""Readers and writers. Every location is a Hadoop URI: a local path, HDFS or an object store."""
