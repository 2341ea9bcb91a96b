"""Writers for tokenized files, mapping exports, exception files, ledgers and manifests."""
