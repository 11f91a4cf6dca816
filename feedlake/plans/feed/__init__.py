"""Jobs that publish to the snapshot topic and audit its messages."""
