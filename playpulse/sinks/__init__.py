"""Writers: the fact table, stored aggregate tables, topic folders and JDBC export."""
