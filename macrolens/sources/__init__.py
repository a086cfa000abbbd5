"""Readers and writers: collector tables, service payloads, the snapshot store."""
