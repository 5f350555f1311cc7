SELECT record_id, make AS manufacturer, model AS model_name, model_year FROM registrations
