SELECT row_id, label_id, target, labelled_at FROM labels_in_force
