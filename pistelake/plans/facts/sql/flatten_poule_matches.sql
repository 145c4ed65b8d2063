SELECT event_key, poule, slot, opponent_slot, name, opponent_name, cell FROM ${sheet_cells}
