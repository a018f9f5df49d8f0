"""Writers: directories, compaction, clustered files, save modes and document indexes."""
