"""Writers that lay records out as topic logs in folders."""
