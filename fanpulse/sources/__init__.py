"""Readers and writers of the member, signal, snapshot, feed and metric tables."""
