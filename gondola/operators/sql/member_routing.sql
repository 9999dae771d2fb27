SELECT archive, inner_zip, table_kind, member_path, entry_order FROM routing
